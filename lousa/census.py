"""School census constants: schemas, category codes and archive layout."""

# Path templates inside a published archive; {year} is the census year.
CENSUS_MEMBER = "microdados_censo_escolar_{year}/dados/microdados_ed_basica_{year}.csv"
COURSE_MEMBER = "microdados_censo_escolar_{year}/dados/cursos_{year}.csv"

# Codes for tp_situacao, tp_localizacao and tp_dependencia.
ACTIVE_STATUS = 1
URBAN, RURAL = LOCATIONS = (1, 2)
FEDERAL, STATE, MUNICIPAL, PRIVATE = NETWORKS = (1, 2, 3, 4)
PUBLIC_NETWORKS = (FEDERAL, STATE, MUNICIPAL)

# Maps each education stage to its enrolment count column.
STAGE_ENROLMENT_COLUMNS = {
    "infantil": "qt_mat_infantil",
    "fundamental": "qt_mat_fundamental",
    "medio": "qt_mat_medio",
    "adultos": "qt_mat_adultos",
}
COUNT_COLUMNS = (
    "qt_salas",
    "qt_docentes",
    "qt_turmas",
    "qt_mat_total",
    *STAGE_ENROLMENT_COLUMNS.values(),
)
FACILITY_COLUMNS = (
    "in_agua",
    "in_energia",
    "in_esgoto",
    "in_internet",
    "in_biblioteca",
    "in_laboratorio",
    "in_quadra",
    "in_cozinha",
    "in_acessibilidade",
    "in_transporte",
)

# The census schema, in the publisher's column order.
COLUMN_TYPES = {
    "nu_ano_censo": "bigint",
    "co_uf": "bigint",
    "co_municipio": "bigint",
    "co_entidade": "bigint",
    "no_entidade": "string",
    "tp_dependencia": "bigint",
    "tp_localizacao": "bigint",
    "tp_situacao": "bigint",
    "co_entidade_anterior": "bigint",
    "ds_endereco": "string",
    "dt_inicio_aulas": "string",
    "nu_latitude": "double",
    "nu_longitude": "double",
    "vl_saldo": "double",
    **dict.fromkeys(COUNT_COLUMNS + FACILITY_COLUMNS, "bigint"),
    "ds_observacao": "string",
}
COURSE_TYPES = {"co_entidade": "bigint", "no_curso": "string", "qt_mat_curso": "bigint"}

# Columns shown in school listings, and fields set by an edit in the update feed.
LISTING_COLUMNS = ("co_entidade", "no_entidade", "tp_dependencia", "tp_localizacao")
EDITABLE_FIELDS = (
    "co_municipio",
    "no_entidade",
    "tp_dependencia",
    "tp_localizacao",
    "qt_mat_total",
)
