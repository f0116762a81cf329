"""A data folder in which faults are the rule. Every value in it is made up for the tests.

There are few keys, in several spellings, so rows collide and tie all the time. Tables skip
deliveries, rows come late, and some are stamped ahead of their delivery.
"""

import csv
import json
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from firmlake.sources.layouts import LAYOUTS, Layout, find_layout
from tests.tables import make_arrow_table, dump_record, moment

_BLANKS = [None, "", " ", "\N{NO-BREAK SPACE} "]
_KEYS = [f"{number:08d}" for number in range(1, 41)]
_NAMES = [
    "Ana  Lima",
    "ana lima",
    'AÇÃO; "X"',
    "a\tb\nc",
    "Straße",
    "fim\\",
    '"',
    '";\n";"',
    "#1",
]
_DATES = [
    "20150101",
    "20141231",
    "20240311",
    "20230311",
    "20240501",
    "20310505",
    "0",
    "20230229",
]
_ACTIVITIES = [
    "5611201",
    "5611201",
    "111301",
    "0111301",
    "0411301",
    "9900800",
    "4711302",
    "x1",
]
_LEGAL_FORMS = ["2062", "2062", "2135", "2305", "1015", "0", "8885", "20621"]

_VALUES_BY_COLUMN = {
    "cnpj_basico": [*_KEYS, "1", "2", "000000019"],
    "cnpj_ordem": ["0001", "0001", "0002", "1", "A001"],
    "cnpj_dv": ["10", "10", "10", "10", "7"],
    "identificador_matriz_filial": ["1", "2", "2", "3"],
    "situacao_cadastral": ["02", "02", "02", "2", "03", "04", "08", "08"],
    "cnae_fiscal_principal": _ACTIVITIES,
    "cnae_fiscal_secundaria": [
        "111301,, 0111301,4711302",
        ",9900800",
        "4711302,5611201",
        ",",
    ],
    "uf": ["SP", "SP", "sp", "RJ", "ZZ"],
    "correio_eletronico": ["A@b.example", "a@b.example", "c@d.example"],
    "natureza_juridica": _LEGAL_FORMS,
    "capital_social": [
        "100,00",
        "100.00",
        "1,005",
        "-5,5",
        "1.234,56",
        "9" * 16 + ",99",
        "1e3",
    ],
    "porte": ["00", "01", "03", "05", "1"],
    "identificador_socio": ["1", "1", "2", "2", "2", "3", "9"],
    "cnpj_cpf_socio": [
        *(key + "000100" for key in _KEYS),
        *["***111111**", "***222222**"] * 15,
    ],
    "qualificacao_socio": ["22", "49"],
    "opcao_simples": ["S", "N", "s"],
    "opcao_mei": ["S", "N"],
    "codigo": _ACTIVITIES[:-2] + _LEGAL_FORMS[:-2],
    "situacao": ["ATIVA", "ativa", "BAIXADA"],
    "abertura": ["01/01/2015", "1/1/2015", "31/12/2014", "30/02/2015", "2015-01-01"],
    "atividade_principal": ["56.11-2-01", "01.11-3-01", "n/a"],
}

_DELIVERY_MONTHS = {
    "empresas": [1, 3, 4, 6],
    "estabelecimentos": [2, 3, 5, 6],
    "socios": [1, 2, 5],
    "simples": [3, 6],
    "cnaes": [1, 4],
    "naturezas": [3, 5],
    "api_empresas": [2],
}

_DUMP_FILES = {
    "dump_cadastro": {
        "b/K1.EMPRECSV": 30,
        "a/deep er/K2.EMPRECSV": 20,
        "SIMPLES/K1.ESTABELE": 60,
        "a/K0.ESTABELE": 60,
        "K1.SIMPLES.SOCIOCSV": 60,
        "F.SIMPLES.CSV": 30,
        "x.EMPRECSV/notes.txt": 2,
        "k3.emprecsv": 2,
    },
    "dump_dominios": {"d/A.CNAECSV": 12, "d/B.CNAECSV": 5, "d/A.NATJUCSV": 20},
}


def _random_value(rng: Random, column: str) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(_BLANKS)
    value = rng.choice(
        _VALUES_BY_COLUMN.get(column, _DATES if column.startswith("data_") else _NAMES)
    )
    return f" {value}\N{NO-BREAK SPACE}" if rng.random() < 0.05 else value


def _random_landed_row(rng: Random, layout: Layout) -> dict:
    month = rng.choice(_DELIVERY_MONTHS[layout.name])
    loaded_at = moment(rng.choice([month] * 6 + [rng.randint(1, month)]), hour=3)
    fields = {column: _random_value(rng, column) for column in layout.columns}
    delay = timedelta(hours=rng.choice([0] * 30 + [24, 25]))
    return {**fields, "carregado_em": loaded_at + delay, "dt": moment(month).date()}


def _random_packed_record(rng: Random, file_path: str, line_number: int) -> dict:
    layout = find_layout(file_path) or LAYOUTS["empresas"]
    fields = [_random_value(rng, column) for column in layout.columns]
    fields = rng.choice([fields] * 15 + [[*fields, None], ["x", *fields[2:]]])
    record = dump_record(layout, fields, rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
    return {"arquivo": file_path, "linha": line_number * 30_000, "registro": record}


def _random_api_call(rng: Random, request_id: int) -> dict:
    payload = {
        "status": rng.choice(["OK", "OK", "OK", "ERROR", None]),
        **{
            name: _random_value(rng, name)
            for name in ("situacao", "abertura", "capital_social")
        },
        "atividade_principal": rng.choice(
            [[{"code": "56.11-2-01"}, {}], [{}], [], None]
        ),
        "qsa": [{"status": "ERROR"}],
    }
    body = json.dumps(
        {name: value for name, value in payload.items() if rng.random() < 0.8}
    )
    return {
        "consulta_id": request_id,
        "cnpj_basico": _random_value(rng, "cnpj_basico") or "",
        "consultado_em": moment(7, rng.randint(1, 3)),
        "http_status": rng.choice([200] * 8 + [399, 400, None]),
        "body": rng.choice(
            [body] * 10 + [body[:-1], f"[{body}]", body * 2, "null", "", None]
        ),
    }


def write_dirty_folder(output_dir: Path, seed: int) -> Path:
    """Write all input tables to `output_dir` as Parquet files."""
    rng = Random(seed)
    for layout in LAYOUTS.values():
        rows = [
            _random_landed_row(rng, layout)
            for _ in range(20 * min(len(layout.columns), 12))
        ]
        pq.write_table(
            make_arrow_table(layout.landed_schema, rows),
            output_dir / f"{layout.name}.parquet",
        )
    for table_name, record_counts in _DUMP_FILES.items():
        records = [
            _random_packed_record(rng, path, line)
            for path in record_counts
            for line in range(record_counts[path])
        ]
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records), output_dir / f"{table_name}.parquet"
        )
    api_calls = pa.Table.from_pylist(
        [_random_api_call(rng, request_id) for request_id in range(120)]
    )
    api_calls = api_calls.set_column(
        3, "http_status", api_calls["http_status"].cast(pa.int32())
    )
    pq.write_table(api_calls, output_dir / "api_respostas.parquet")
    return output_dir
