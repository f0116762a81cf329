"""Test that delivery queries return the same results for dump files and a table of packed records."""

import pyarrow.parquet as pq
import pytest

from firmlake.queries import deliveries
from firmlake.queries.inputs import LOOKUP_DUMP, REGISTRY_DUMP, read_packed_records
from firmlake.sources.dumps import DumpFolder, PackedDump
from tests.compare import assert_tables_equal


@pytest.mark.parametrize(
    "query",
    [
        deliveries.site_records,
        deliveries.company_shards,
        deliveries.lookup_entries,
        deliveries.file_verdicts,
    ],
)
def test_dump_folder_matches_packed_dump(spark, dirty_dir, tmp_path, query):
    for name in (REGISTRY_DUMP, LOOKUP_DUMP):
        for row in (
            pq.read_table(dirty_dir / f"{name}.parquet").sort_by("linha").to_pylist()
        ):
            path = tmp_path / row["arquivo"]
            path.parent.mkdir(parents=True, exist_ok=True)
            with path.open("ab") as file:
                file.write(row["registro"] + b"\n")
    packed = PackedDump(
        read_packed_records(spark, str(dirty_dir), REGISTRY_DUMP, LOOKUP_DUMP)
    )
    assert_tables_equal(query(DumpFolder(spark, str(tmp_path))), query(packed))
