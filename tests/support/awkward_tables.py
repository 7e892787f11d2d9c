"""Small input tables covering edge cases: nulls, ties, duplicates, hot keys and corrupt data.

All data here is synthetic, including the deliberately corrupted files and text.
"""

import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from lousa.census import (
    CENSUS_MEMBER,
    COLUMN_TYPES,
    COUNT_COLUMNS,
    COURSE_MEMBER,
    FACILITY_COLUMNS,
)
from lousa.queries.parameters import MUNICIPALITY
from lousa.sources.tables import SCHEMAS, table_path
from tests.support.builders import JUNE_10, make_arrow_table, make_zip
from tests.support.compare import read_stored_rows

MUNICIPALITY_CODES = [MUNICIPALITY] * 5 + [
    1100001,
    1100002,
    1200001,
    2900001,
    9999999,
    None,
]
NAME_PARTS = (
    ["ESCOLA MUNICIPAL", "Escola\xa0Estadual", "COLÉGIO", "E.M.", ""],
    ["São José", "SÃO JOSÉ", "INTEGRAÇÃO", "ÍNTEGRA", "alagoado", "DO CAMPO", ""],
    [
        "RIBEIRA",
        "RIBEIRO",
        "RIBIERA",
        '"SOL"; ANEXO',
        "1º\nDE MAIO",
        "🏫 –",
        "A\\B",
        "",
        "",
    ],
)
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "NA",
    "?",
    "AB",
    "ABC",
    "ABD",
    "AAAA",
    "AAAAAAA",
    "x\r",
    '"',
]
EDGE_CASE_FIELDS = [
    *("", '""', "NA", '"NA"', "na", "NULL", "#N/A N/A", " ", "True", "FALSE"),
    *("007", "+12", "-0", '"4"', " 5", "99999999999999999999", "-9223372036854775808"),
    *("-3,75", "1.5", "1.234,5", "12F", "1d", ",5", "1e3", "2025-01-02", '"7\n"', "²"),
    *('a"b', '"a"b"c', '"x;y"', '"line\r\n\r\nbreak"', '"say ""hi"""'),
    *("back\\", "lone\rcr", "\x85"),
]
FORMER_NAMES = {
    "QT_MAT_TOTAL": ["QT_ALUNOS"],
    "QT_SALAS": ["NU_SALAS", "QT_SALAS_AULA"],
}
HEADER_NAMES = [
    *(name.upper() for name in COLUMN_TYPES if name not in FACILITY_COLUMNS[1:]),
    *(
        "QT_ALUNOS",
        "NU_SALAS",
        "QT_SALAS_AULA",
        "QT_PISCINAS",
        "OBSERVAÇÃO.1",
        "ARCHIVE_ID",
        "",
    ),
]
MODELS = {
    "constant": "select 1 as id;",
    "commented": "-- no; really\nselect co_entidade AS Code, 'a;b' as note from schools /* ; */",
    "nothing": "select null as unknown from municipalities where false",
    "two_queries": "select 1; select 2",
    "a_command": "drop view schools",
    "unknown_column": "select in_piscina from schools",
}


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> None:
    """Write all input tables as Parquet. Omitted tables are empty, except the data dictionary."""
    for name in SCHEMAS:
        rows = dictionary() if name == "data_dictionary" else tables.get(name, [])
        pq.write_table(make_arrow_table(name, rows), table_path(str(folder), name))


def make_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "schools": _with_duplicates(rng, [_random_school(rng, n) for n in range(1500)]),
        "school_updates": _with_duplicates(
            rng, [_random_update(rng, n) for n in range(600)]
        ),
        "name_searches": [_random_search(rng, n) for n in range(300)],
        "municipalities": [
            {
                "co_municipio": code,
                "no_municipio": "Vila",
                "co_uf": code // 100_000,
                "no_uf": f"Estado {code // 100_000}",
                "no_regiao": f"Região {code // 1_000_000}",
            }
            for code in (MUNICIPALITY, 1100001, 1100002, 1100003, 1200001, 2900001)
        ],
        "csv_extracts": [
            {
                "file_id": n,
                "file_name": "../same name.csv",
                "census_year": rng.choice([2024, 2025]),
                "arrived_at": _random_timestamp(rng),
                "content": _random_csv(rng, HEADER_NAMES, overlong=0.1),
            }
            for n in range(80)
        ],
        "census_archives": _random_downloads(rng),
        "sql_models": [
            {"model_name": name, "sql_text": sql} for name, sql in MODELS.items()
        ],
    }


def merge_with_stored_tables(
    tables: dict[str, list[dict]], data_dir: str
) -> dict[str, list[dict]]:
    """Union each table with its rows in ``data_dir``, deduplicating municipalities by code."""
    merged = {
        name: rows + read_stored_rows(data_dir, name) for name, rows in tables.items()
    }
    municipalities_by_code = {
        row["co_municipio"]: row for row in merged["municipalities"]
    }
    return {**merged, "municipalities": list(municipalities_by_code.values())}


def dictionary() -> list[dict]:
    codes = {
        "TP_DEPENDENCIA": [
            (1, "Federal"),
            (2, "Estadual"),
            (3, "Municipal"),
            (3, "Again"),
        ],
        "TP_LOCALIZACAO": [(1, "Urbana"), (2, "Rural")],
        "IN_AGUA": [(0, "Não"), (1, "Sim")],
    }
    limits = {"QT_SALAS": (0, 3), "QT_DOCENTES": (1, None), "NU_LATITUDE": (-90, 90)}
    return [
        {
            "column_name": name,
            "data_type": data_type,
            "is_required": name in ("CO_ENTIDADE", "NO_ENTIDADE"),
            "min_value": limits.get(name, (None, None))[0],
            "max_value": limits.get(name, (None, None))[1],
            "former_names": FORMER_NAMES.get(name, []),
            "codes": codes.get(name),
        }
        for name, data_type in zip(map(str.upper, COLUMN_TYPES), COLUMN_TYPES.values())
    ]


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_school_code(rng: Random) -> int | None:
    return rng.choices([7, None, rng.randrange(260)], [10, 3, 87])[0]


def _random_name(rng: Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_NAMES)
    if rng.random() < 0.05:
        return " ".join(f"W{n * n}" for n in range(rng.randrange(12, 70)))
    return " ".join(map(rng.choice, NAME_PARTS))


def _random_timestamp(rng: Random) -> datetime:
    minutes = rng.choice([0, 0, 30, 60, 61, 90, 24 * 60 - 30, rng.randrange(24 * 60)])
    day = rng.choice([0, 9, 10, 13, 14, 15, 20, 21, 26, 27, 28, 29])
    return JUNE_10 + timedelta(
        days=day, minutes=minutes, microseconds=rng.choice([0, 0, 0, 1])
    )


def _random_school(rng: Random, record_id: int) -> dict:
    latitude, longitude = rng.choice(
        [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)),
            (rng.gauss(-10, 1e-4), rng.gauss(-40, 1e-4)),
            (rng.choice([-1.0, 0.0, 1.0]), rng.choice([-180.0, -179.0, 179.0, 180.0])),
            (
                rng.choice([90.0, 123.4, float("nan"), None]),
                rng.choice([0.0, 50.0, None]),
            ),
        ]
    )
    return {
        "record_id": 2**53 + record_id,
        "nu_ano_censo": rng.choice([2019, 2021, 2022, 2023, 2024, 2024, 2025, 2025]),
        "co_uf": rng.choice([11, 29, 29, None]),
        "co_municipio": rng.choice(MUNICIPALITY_CODES),
        "co_entidade": _random_school_code(rng),
        "no_entidade": _random_name(rng),
        "tp_dependencia": rng.choice([1, 2, 3, 3, 3, 4, 0, 9, None]),
        "tp_localizacao": rng.choice([1, 2, 2, 2, 9, None]),
        "tp_situacao": rng.choice([1] * 9 + [2, 3, None]),
        "co_entidade_anterior": rng.randrange(280) if rng.random() < 0.2 else None,
        "ds_endereco": rng.choice(
            ["Rua A, 1", "RUA Á 1", "-", None, *map(str, range(30))]
        ),
        "nu_latitude": latitude,
        "nu_longitude": longitude,
        "vl_saldo": rng.choice(
            [
                0.0,
                -3.75,
                0.1 + 0.2,
                1e7,
                1.25e-9,
                1e22,
                float("nan"),
                float("inf"),
                None,
            ]
        ),
        **{
            name: rng.choice([-1, 0, None, 2, 3, 4, 6, 6, 12, 12, 5000])
            for name in COUNT_COLUMNS
        },
        **{name: rng.choice([0, 0, 1, 1, 1, 9, None]) for name in FACILITY_COLUMNS},
        "ds_observacao": rng.choices(
            [None, "", "null", 'a "b"\r\n;' * 6000], [80, 9, 9, 2]
        )[0],
        "loaded_at": _random_timestamp(rng),
    }


def _random_update(rng: Random, update_id: int) -> dict:
    changed_at = _random_timestamp(rng)
    delay = timedelta(hours=rng.choice([0, 0, 0.5, -1, 24, 72, 73, 200]))
    return {
        "update_id": update_id,
        "co_entidade": 7 if rng.random() < 0.3 else _random_school_code(rng),
        "op": rng.choice(["U"] * 9 + ["D", "D", "u", "X", None]),
        "changed_at": changed_at if rng.random() < 0.95 else None,
        "received_at": changed_at + delay,
        "co_municipio": rng.choice(MUNICIPALITY_CODES),
        "no_entidade": _random_name(rng),
        "tp_dependencia": rng.choice([1, 3, None]),
        "tp_localizacao": rng.choice([1, 2, None]),
        "qt_mat_total": rng.choice([-1, 0, 6, 12, None]),
    }


def _random_search(rng: Random, search_id: int) -> dict:
    terms = [
        "escola",
        "SÃO",
        "josé",
        "o",
        " ",
        "AB",
        "IBEIR",
        "1º",
        "a mun",
        "MUNICIPAL São",
        "zz",
    ]
    pattern = "|".join(rng.choices(terms, k=rng.randint(1, 4)))
    return {
        "search_id": search_id,
        "requested_at": _random_timestamp(rng),
        "co_municipio": rng.choice([*MUNICIPALITY_CODES, 290001]),
        "wanted_name": _random_name(rng),
        "name_pattern": rng.choice(
            [pattern] * 20 + [None, "", "a|", "a||b", "(", "a.*", "a\n"]
        ),
        "confirmed_entidade": _random_school_code(rng),
    }


def _random_field(rng: Random, column: str) -> str:
    if rng.random() < 0.08:
        return rng.choice(EDGE_CASE_FIELDS)
    if column == "CO_MUNICIPIO":
        return rng.choice([f"+0{MUNICIPALITY}", *map(str, MUNICIPALITY_CODES)])
    if column.startswith(("NO_", "DS_")):
        return rng.choice(
            ["ESCOLA Lagoa", "INTEGRAÇÃO", "ÍNTEGRA", '"A;\n""B"""', "AB", "true"]
        )
    return str(rng.randrange(1, 12 if column == "CO_ENTIDADE" else 4))


def _random_csv(rng: Random, column_names: list[str], overlong: float) -> bytes:
    columns = [
        name for name in column_names if rng.random() < (0.9 if "_ENT" in name else 0.6)
    ]
    rng.shuffle(columns)
    lines = [
        ";".join(
            rng.choice([name, name, name.lower(), f'"{name}"']) for name in columns
        )
    ]
    for _ in range(rng.choice([0, 1, 5, 25])):
        fields = [_random_field(rng, name) for name in columns]
        if rng.random() < 0.1:
            fields = fields[: rng.randrange(len(fields) + 1)]
        extra_fields = (
            ";;x" if rng.random() < overlong else rng.choice(["", "", ";", ';"";'])
        )
        lines += [";".join(fields) + extra_fields] * rng.choice([1, 1, 2])
        lines += [""] * (rng.random() < 0.1)
    newline = rng.choice(["\n", "\r\n"])
    text = (
        rng.choice(["", "", newline]) + newline.join(lines) + rng.choice(["", newline])
    )
    malformed_texts = ["", newline, text + '\n"never closed', f"co_uf;CO_UF;{text}"]
    return rng.choice([text] * 20 + malformed_texts).encode(
        rng.choice(["latin-1"] * 5 + ["utf-8"])
    )


def _random_downloads(rng: Random) -> list[dict]:
    csv_versions = {
        url_id: [_random_csv(rng, HEADER_NAMES, 0.005) for _ in range(3)]
        for url_id in range(20)
    }
    rows = []
    for archive_id in rng.sample(range(1000), 120):
        url_id = 0 if rng.random() < 0.3 else rng.randrange(20)
        year = 2025 - url_id % 3 // 2
        census_member = CENSUS_MEMBER.format(year=year)
        members = {
            rng.choice([census_member] * 15 + [census_member.upper()]): rng.choice(
                csv_versions[url_id]
            ),
            COURSE_MEMBER.format(year=year): _random_csv(
                rng, ["CO_ENTIDADE", "NO_CURSO", "QT_MAT_CURSO"], 0.005
            ),
            rng.choice(["ação/", "A.CSV", "../x.csv", "/x", "a/..", "a..b/..c"]): b"",
        }
        content = make_zip(
            members, rng.choice([zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
        )
        data_offset = 30 + len(census_member) + 2
        corrupted = (
            content[:data_offset]
            + bytes([content[data_offset] ^ 0x55])
            + content[data_offset + 1 :]
        )
        rows.append(
            {
                "archive_id": archive_id,
                "url": f"https://example.org/{url_id}/census.zip",
                "census_year": year,
                "fetched_at": _random_timestamp(rng),
                "http_status": rng.choice([200] * 20 + [204, 404, None]),
                "content": rng.choice(
                    [content] * 20 + [corrupted, content[:-30], b"", None]
                ),
            }
        )
    return rows
