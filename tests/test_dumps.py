"""Test dump file discovery and parsing. The malformed records are intentional and synthetic."""

import csv
import re
from functools import partial
from random import Random

import pytest

from firmlake.plans.intake import validate_files
from firmlake.sources.dumps import DumpFolder, MissingDumpError, UnreadableDumpError
from firmlake.sources.layouts import (
    ACTIVITIES,
    COMPANIES,
    PARTNERS,
    layout_name_sql,
    find_layout,
)
from firmlake.storage.warehouse import INTAKE
from tests.compare import assert_rows_equal
from tests.tables import company, dump_record, make_df, lookup_entry, write_dump


def read_bytes(spark, tmp_path, content: bytes):
    (tmp_path / "A.CNAECSV").write_bytes(content)
    return DumpFolder(spark, str(tmp_path)).accepted(ACTIVITIES)


def with_bare_quotes(row) -> bytes:
    """Encode a row, quoting only fields with a leading quote, a delimiter or a line break."""

    def encode_field(value: str) -> bytes:
        needs_quotes = re.search('^"|[;\r\n]', value)
        return (
            dump_record(ACTIVITIES, [value])
            if needs_quotes
            else value.encode("latin-1")
        )

    return b";".join(encode_field(value or "") for value in row)


def test_layout_is_inferred_from_file_name(spark):
    cases = {
        "a/b/K.EMPRECSV": "empresas",
        "SIMPLES.ESTABELE": "estabelecimentos",
        "F.SIMPLES.CSV.D07": "simples",
        "SIMPLES/notes.txt": None,
        "k.emprecsv": None,
        "K.EMPRECSV.tmp": None,
    }
    assert {path: getattr(find_layout(path), "name", None) for path in cases} == cases
    paths = make_df(spark, "path STRING", [(path,) for path in cases])
    assert_rows_equal(
        paths.selectExpr("path", layout_name_sql("path")), list(cases.items())
    )


def test_reads_files_with_filesystem_cache_disabled(spark, tmp_path, configure):
    configure({"fs.viewfs.impl.disable.cache": "true"})
    entries = read_bytes(spark, tmp_path, b'"1";"ONE"\n')
    assert_rows_equal(
        entries.select("arquivo", "codigo", "descricao"), [("A.CNAECSV", "1", "ONE")]
    )


def test_discovers_shards_with_nested_paths_and_unusual_names(spark, tmp_path):
    names = ["K.EMPRECSV", "a b/c+d/[1]%20.EMPRECSV", "x{1,2}/#?.EMPRECSV"]
    names += ["_julho/K1.EMPRECSV", ".sync/K2.EMPRECSV", "_K3.EMPRECSV", ".K4.EMPRECSV"]
    names += ["k.EMPRECSV", "março/AÇÃO~$.EMPRECSV", "10:30/K:5.EMPRECSV"]
    names += [f"{'long' * 60}/a=b/{'K' * 200}.EMPRECSV"]
    root = write_dump(tmp_path / "in put [0]", {name: [company("1")] for name in names})
    rows = DumpFolder(spark, root).accepted(COMPANIES)
    assert_rows_equal(
        rows.select("arquivo", "cnpj_basico"), [(name, "1") for name in names]
    )


def test_unreadable_file_raises_error_with_file_name(spark, tmp_path):
    delivery = DumpFolder(
        spark, write_dump(tmp_path, {"a/LOST.EMPRECSV": [company("1")]})
    )
    assert delivery.layouts() == [COMPANIES]
    (tmp_path / "a/LOST.EMPRECSV").unlink()
    with pytest.raises(UnreadableDumpError, match="a/LOST.EMPRECSV"):
        delivery.accepted(COMPANIES)


def test_lookup_is_read_from_first_file_only(spark, tmp_path):
    files = {
        "a/T1.CNAECSV": [lookup_entry("1")],
        "a/old/T0.CNAECSV": [lookup_entry("2")],
    }
    delivery = DumpFolder(spark, write_dump(tmp_path, files))
    assert_rows_equal(delivery.accepted(ACTIVITIES).select("codigo"), [("1",)])


def test_missing_shards_read_as_empty_but_missing_lookup_raises(spark, tmp_path):
    delivery = DumpFolder(spark, str(tmp_path))
    assert_rows_equal(delivery.accepted(PARTNERS).select(*PARTNERS.columns), [])
    with pytest.raises(MissingDumpError):
        delivery.accepted(ACTIVITIES)


def test_parses_csv_dialect(spark, tmp_path):
    content = (
        '"AÇÃO; ""X""";"ENDS\\"\n"";\n 01 ;#x\r\n"a\nb";"c\r\n"\r\n"last";"no line end"'
    )
    assert_rows_equal(
        read_bytes(spark, tmp_path, content.encode("latin-1")).select(
            *ACTIVITIES.columns
        ),
        [
            ('AÇÃO; "X"', "ENDS\\"),
            (None, None),
            (" 01 ", "#x"),
            ("a\nb", "c\r\n"),
            ("last", "no line end"),
        ],
    )


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_values_round_trip_in_order_for_any_split_size(
    spark, tmp_path, configure, block_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    rng = Random(block_bytes)

    def generate_value() -> str | None:
        length = rng.choice([0, 1, 2, 3, 5, 8] * 10 + [400])
        return "".join(rng.choices('""";;\n\n\r\\ aaaaÃÿ\0', k=length)) or None

    rows = [(generate_value(), generate_value()) for _ in range(600)]
    quoting_modes = (csv.QUOTE_ALL, csv.QUOTE_MINIMAL)
    encoders = [
        partial(dump_record, ACTIVITIES, quoting=quoting) for quoting in quoting_modes
    ]
    content = b"".join(
        rng.choice([*encoders, with_bare_quotes])(row) + b"\n" for row in rows
    )
    records = read_bytes(spark, tmp_path, content).collect()
    records.sort(key=lambda record: (record.block, record.line))
    assert [(record.codigo, record.descricao) for record in records] == rows


def test_unclosed_quote_does_not_corrupt_subsequent_records(spark, tmp_path):
    content = b'"1";"cut off\n"2";"whole"\n3;bare\n"4";"two\nlines"\n"5";"x"\n'
    rows = (
        read_bytes(spark, tmp_path, content)
        .filter("codigo != '1'")
        .select(*ACTIVITIES.columns)
    )
    assert_rows_equal(
        rows, [("2", "whole"), ("3", "bare"), ("4", "two\nlines"), ("5", "x")]
    )


@pytest.mark.parametrize(
    "first_line", [b'0;TUBO 5" ACO', b'0;"never closed', b'0;";never closed']
)
def test_unbalanced_quote_in_unquoted_file_does_not_drop_other_records(
    spark, tmp_path, configure, first_line
):
    configure({"spark.sql.files.maxPartitionBytes": 10_000})
    content = b"\n".join(
        [first_line, *(b"%d;good" % number for number in range(1, 5001))]
    )
    rows = (
        read_bytes(spark, tmp_path, content)
        .filter("codigo != '0'")
        .select(*ACTIVITIES.columns)
    )
    assert_rows_equal(rows, [(str(number), "good") for number in range(1, 5001)])


def test_reads_directory_of_part_files_as_one_file(spark, tmp_path):
    lines = spark.range(30, numPartitions=3).selectExpr("concat(id, ';x')")
    lines.write.text(str(tmp_path / "big" / "A.CNAECSV"))
    rows = (
        DumpFolder(spark, str(tmp_path))
        .accepted(ACTIVITIES)
        .orderBy("block", "line")
        .collect()
    )
    assert [(row.arquivo, row.codigo) for row in rows] == [
        ("big/A.CNAECSV", str(number)) for number in range(30)
    ]


def test_records_with_wrong_field_count_are_quarantined(spark, tmp_path, warehouse):
    long_value = "many" * 5000
    files = {
        "A.CNAECSV": [["1", "fits"], ["2"], ["2"], ["3", "too", long_value]],
        "B.CNAECSV": [["4", "also checked"], []],
        "K.EMPRECSV": [company("1")],
    }
    report = validate_files(
        DumpFolder(spark, write_dump(tmp_path / "in", files)), warehouse
    )
    assert_rows_equal(
        report.read(),
        [
            ("A.CNAECSV", "cnaes", 1, 3),
            ("B.CNAECSV", "cnaes", 1, 1),
            ("K.EMPRECSV", "empresas", 1, 0),
        ],
    )
    assert_rows_equal(
        warehouse.table(INTAKE, "quarantine").read().drop("entity"),
        [
            ("A.CNAECSV", '"2"', 2),
            ("A.CNAECSV", f'"3";"too";"{long_value}"', 1),
            ("B.CNAECSV", "", 1),
        ],
    )
