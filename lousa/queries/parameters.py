"""Shared query parameters: target census year, municipality and school name search terms."""

YEAR = 2025
MUNICIPALITY = 2932408
NAME_TERMS = ("INTEGRA", "LAGOA")
NAME_PATTERN = "|".join(NAME_TERMS)
