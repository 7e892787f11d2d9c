"""Compare the archive queries against a pure-Python reference that unzips and parses each download."""

import re
from collections import Counter, defaultdict
from datetime import datetime
from functools import cache

from lousa.census import COLUMN_TYPES, COURSE_MEMBER
from lousa.queries import archives, streams
from lousa.queries.parameters import MUNICIPALITY
from tests.support import plain_csv
from tests.support.compare import assert_same_rows, read_stored_rows
from tests.support.plain_csv import PARSERS, integer
from tests.support.plain_tables import get_current_records, former_names


@cache
def judged(data_dir):
    """Return all downloads with their validation results, ordered by fetch time."""
    downloads = read_stored_rows(data_dir, "census_archives")
    downloads.sort(key=lambda row: (row["fetched_at"], row["archive_id"]))
    return [plain_csv.validate_download(row) for row in downloads]


def sound(data_dir):
    return [row for row in judged(data_dir) if row["verdict"] == "sound"]


def get_latest_downloads(downloads):
    return list({row["url"]: row for row in downloads}.values())


def parse_columns(record, *columns):
    return tuple(
        PARSERS[COLUMN_TYPES[name]](record.get(name.upper())) for name in columns
    )


def get_enrolment(record):
    return integer(record.get("QT_MAT_TOTAL", record.get("QT_ALUNOS")))


def is_match(record):
    return bool(
        re.search("INTEGRA|LAGOA", record.get("NO_ENTIDADE") or "", re.IGNORECASE)
    )


def get_municipality_records(download):
    return [
        r
        for r in download["sheet"].texts()
        if parse_columns(r, "co_municipio") == (MUNICIPALITY,)
    ]


def list_expected_members(data_dir):
    return [
        (
            row["archive_id"],
            entry.filename,
            entry.file_size,
            entry.filename.endswith(".csv"),
        )
        for row in judged(data_dir)
        if (archive := plain_csv.open_zip(row["content"]))
        for entry in archive.infolist()
    ]


def test_explore(spark, data_dir):
    columns = ("co_entidade", "no_entidade", "tp_dependencia", "tp_localizacao")
    expected = [
        (row["archive_id"], *parse_columns(record, *columns), is_match(record))
        for row in sound(data_dir)
        if row["census_year"] == 2025
        for record in get_municipality_records(row)
    ]
    assert_same_rows(archives.census_extract_explore(spark, data_dir), expected)


def test_report(spark, data_dir):
    expected = [
        (
            row["archive_id"],
            len(row["content"]),
            round(len(row["content"]) / 2**20, 1),
            [name for name in row["members"] if name.endswith(".csv")],
            len(row["sheet"].records),
            f"{len(row['sheet'].records):,}",
            len(get_municipality_records(row)),
            sum(map(is_match, get_municipality_records(row))),
            row["sheet"].header[:30],
        )
        for row in sound(data_dir)
    ]
    assert_same_rows(archives.census_extract_report(spark, data_dir), expected)


def test_land_typed(spark, data_dir):
    parsers = {
        rule["column_name"]: PARSERS[rule["data_type"]]
        for rule in read_stored_rows(data_dir, "data_dictionary")
    }
    landed = archives.census_land_typed(spark, data_dir)
    expected = [
        (
            row["archive_id"],
            row["census_year"],
            *parse_columns(record, *landed.columns[2:]),
        )
        for row in get_latest_downloads(sound(data_dir))
        for record in row["sheet"].texts(former_names(data_dir))
        if all(
            record.get(name) is None or parse(record[name]) is not None
            for name, parse in parsers.items()
        )
    ]
    assert_same_rows(landed, expected)


def test_refresh_summary(spark, data_dir):
    municipality_names = {
        m["co_municipio"]: m["no_municipio"]
        for m in read_stored_rows(data_dir, "municipalities")
    }
    groups = defaultdict(list)
    for row in get_latest_downloads(sound(data_dir)):
        for record in row["sheet"].texts():
            code, municipality, network = parse_columns(
                record, "co_entidade", "co_municipio", "tp_dependencia"
            )
            if (
                code is not None
                and municipality in municipality_names
                and network in (1, 2, 3, 4)
            ):
                entry = (
                    code,
                    *parse_columns(record, "tp_localizacao"),
                    get_enrolment(record),
                )
                groups[
                    row["census_year"],
                    municipality,
                    network,
                    municipality_names[municipality],
                ].append(entry)
    expected = [
        (
            *key,
            len(entries),
            len({code for code, _, _ in entries}),
            len({code for code, location, _ in entries if location == 2}),
            sum(enrolment or 0 for _, _, enrolment in entries),
        )
        for key, entries in groups.items()
    ]
    assert_same_rows(archives.census_elt_refresh(spark, data_dir), expected)


def test_list_members(spark, data_dir):
    assert_same_rows(
        archives.zip_list_members(spark, data_dir), list_expected_members(data_dir)
    )


def test_csv_members(spark, data_dir):
    expected = [entry[:2] for entry in list_expected_members(data_dir) if entry[3]]
    assert_same_rows(archives.suffix_match(spark, data_dir), expected)


def test_read_member(spark, data_dir):
    raw_downloads = read_stored_rows(data_dir, "census_archives")
    downloads = [
        plain_csv.validate_download(row, COURSE_MEMBER) for row in raw_downloads
    ]
    expected = [
        (
            row["archive_id"],
            row["census_year"],
            integer(record.get("CO_ENTIDADE")),
            record.get("NO_CURSO"),
            integer(record.get("QT_MAT_CURSO")),
        )
        for row in downloads
        if row["verdict"] == "sound"
        for record in row["sheet"].texts()
    ]
    assert_same_rows(archives.zip_read_member(spark, data_dir), expected)


def test_course_offer(spark, data_dir):
    offers = defaultdict(list)
    for row in get_latest_downloads(sound(data_dir)):
        courses = plain_csv.validate_download(row, COURSE_MEMBER)
        schools = {integer(r.get("CO_ENTIDADE")): r for r in row["sheet"].texts()} | {
            None: {}
        }
        for course in courses["sheet"].texts() if courses["verdict"] == "sound" else []:
            code = integer(course.get("CO_ENTIDADE"))
            school_attributes = parse_columns(
                schools.get(code, {}), "co_municipio", "tp_dependencia"
            )
            enrolment = integer(course.get("QT_MAT_CURSO")) or 0
            offers[
                row["census_year"], *school_attributes, course.get("NO_CURSO")
            ].append((code, enrolment))
    expected = [
        (
            *key,
            len(entries),
            len(dict(entries).keys() - {None}),
            sum(enrolment for _, enrolment in entries),
        )
        for key, entries in offers.items()
    ]
    assert_same_rows(archives.course_offer_by_municipality(spark, data_dir), expected)


def test_integrity(spark, data_dir):
    def has_unsafe_path(members):
        return any(path.startswith("/") or ".." in path.split("/") for path in members)

    latest_ids = {row["archive_id"] for row in get_latest_downloads(judged(data_dir))}
    expected = [
        (
            row["archive_id"],
            row["verdict"],
            len(row["sheet"].records) if "sheet" in row else None,
            has_unsafe_path(row["members"]) if "members" in row else None,
            row["verdict"] != "sound" and row["archive_id"] in latest_ids,
        )
        for row in judged(data_dir)
    ]
    assert_same_rows(archives.archive_integrity_check(spark, data_dir), expected)


def test_incremental_load(spark, data_dir):
    loaded, expected = {}, []
    for row in judged(data_dir):
        action = "rejected"
        if row["verdict"] == "sound":
            previous = loaded.get(row["url"])
            action = "loaded"
            if previous:
                action = "skipped" if previous["data"] == row["data"] else "replaced"
            loaded[row["url"]] = row
        n_records = (
            len(loaded[row["url"]]["sheet"].records) if row["url"] in loaded else 0
        )
        run_no = 1 if row["fetched_at"] < datetime(2026, 6, 25) else 2
        expected.append((row["archive_id"], run_no, action, n_records))
    assert_same_rows(archives.archive_incremental_load(spark, data_dir), expected)


def test_revision_diff(spark, data_dir):
    def count_record_occurrences(download):
        return Counter(
            (
                *parse_columns(record, "co_entidade", "no_entidade", "tp_dependencia"),
                get_enrolment(record),
            )
            for record in download["sheet"].texts()
        )

    previous_by_url, expected = {}, []
    for row in sound(data_dir):
        if previous := previous_by_url.get(row["url"]):
            before, after = count_record_occurrences(
                previous
            ), count_record_occurrences(row)
            expected += [
                (
                    row["archive_id"],
                    previous["archive_id"],
                    *values,
                    before[values],
                    after[values],
                )
                for values in before | after
                if before[values] != after[values]
            ]
        previous_by_url[row["url"]] = row
    assert_same_rows(archives.archive_revision_diff(spark, data_dir), expected)


def test_reconcile(spark, data_dir):
    published = defaultdict(list)
    for row in get_latest_downloads(
        row for row in sound(data_dir) if row["census_year"] == 2025
    ):
        for record in row["sheet"].texts():
            published[integer(record.get("CO_ENTIDADE"))].append(record)
    loaded = {row["co_entidade"]: row for row in get_current_records(data_dir, 2025)}
    expected = []
    for code in (published.keys() | loaded.keys()) - {None}:
        mismatched_columns = [
            name
            for name in ("co_municipio", "no_entidade", "qt_mat_total")
            if code in loaded
            and any(
                parse_columns(r, name) != (loaded[code][name],) for r in published[code]
            )
        ]
        if code in loaded and published[code]:
            status = "differs" if mismatched_columns else "same"
        else:
            status = "only_table" if code in loaded else "only_archive"
        expected.append((code, status, len(published[code]), mismatched_columns))
    assert_same_rows(archives.archive_table_reconcile(spark, data_dir), expected)


def test_streaming_ingest(spark, data_dir):
    match_flags = defaultdict(list)
    for row in sound(data_dir):
        for record in row["sheet"].texts():
            key = (
                row["archive_id"],
                row["census_year"],
                *parse_columns(record, "co_municipio"),
            )
            match_flags[key].append(is_match(record))
    expected = [(*key, len(flags), sum(flags)) for key, flags in match_flags.items()]
    assert_same_rows(streams.stream_archive_ingest(spark, data_dir), expected)
