"""Test helpers for building small raw tables and dump files. All companies and people are fictional."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmlake.run import Run
from firmlake.sources.landed import RawReader
from firmlake.sources.layouts import LAYOUTS, Layout, find_layout

AS_OF = date(2024, 6, 30)


def moment(month: int, day: int = 1, hour: int = 0) -> datetime:
    """Return a UTC timestamp in 2024."""
    return datetime(2024, month, day, hour, tzinfo=timezone.utc)


def make_run(month: int) -> Run:
    """Build a run timestamped at the start of the given month of 2024."""
    return Run(moment(month), AS_OF)


def _with_delivery_metadata(month: int, fields: dict) -> dict:
    return {"carregado_em": moment(month), "dt": moment(month).date(), **fields}


def company(key: str | None, month: int = 1, **fields) -> dict:
    """Build a raw company row."""
    defaults = {
        "razao_social": "Firma",
        "natureza_juridica": "2062",
        "capital_social": "100,00",
    }
    return _with_delivery_metadata(
        month, {"cnpj_basico": key, "porte": "01", **defaults, **fields}
    )


def site(key: str | None, number: int = 1, month: int = 1, **fields) -> dict:
    """Build a raw row for an active site; number 1 is the head office."""
    defaults = {
        "cnpj_basico": key,
        "cnpj_ordem": f"{number:04d}",
        "cnpj_dv": "00",
        "identificador_matriz_filial": "1" if number == 1 else "2",
        "situacao_cadastral": "02",
        "data_inicio_atividade": "20200115",
        "cnae_fiscal_principal": "5611201",
        "uf": "SP",
    }
    return _with_delivery_metadata(month, {**defaults, **fields})


def partner(
    key: str | None, document: str | None = "***000001**", month: int = 1, **fields
):
    """Build a raw row for an individual partner."""
    defaults = {
        "identificador_socio": "2",
        "nome_socio": "Ana Lima",
        "qualificacao_socio": "49",
    }
    return _with_delivery_metadata(
        month, {"cnpj_basico": key, "cnpj_cpf_socio": document, **defaults, **fields}
    )


def tax_option(key: str | None, month: int = 1, **fields) -> dict:
    """Build a raw row for a company in the small-business tax regime (Simples)."""
    return _with_delivery_metadata(
        month, {"cnpj_basico": key, "opcao_simples": "S", "opcao_mei": "N", **fields}
    )


def lookup_entry(
    code: str | None, description: str | None = "Algo", month: int = 1
) -> dict:
    """Build a raw lookup table row."""
    return _with_delivery_metadata(month, {"codigo": code, "descricao": description})


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from rows, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema."""
    struct = StructType.fromDDL(schema)
    row_dicts = (dict(zip(struct.names, row, strict=True)) for row in rows)
    return spark.createDataFrame(make_arrow_table(struct, row_dicts), struct)


def make_in_memory_reader(spark: SparkSession, **tables: list[dict]) -> RawReader:
    """Build an in-memory reader for landed raw tables; omitted tables are empty."""

    def read(name: str) -> DataFrame:
        schema = LAYOUTS[name].landed_schema
        return spark.createDataFrame(
            make_arrow_table(schema, tables.get(name, [])), schema
        )

    return read


def dump_record(
    layout: Layout, row: Mapping | Sequence, quoting: int = csv.QUOTE_ALL
) -> bytes:
    """Encode a raw row or a list of fields as a CSV record in the dump file format."""
    fields = (
        [row.get(column) for column in layout.columns]
        if isinstance(row, Mapping)
        else row
    )
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n").encode("latin-1")


def write_dump(
    directory: Path, files: Mapping[str, Iterable[Mapping | Sequence]]
) -> str:
    """Write dump files, keyed by relative path, and return the root directory."""
    for name, rows in files.items():
        path = directory / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            b"".join(dump_record(find_layout(name), row) + b"\n" for row in rows)
        )
    return str(directory)
