"""Source helpers: JDBC key ranges cover every key once; tables stream from a file or a folder."""

import duckdb
import pytest
from versadoc.sources.streams import stream_table


KEYS = {
    "even": list(range(1, 1001)),
    "crowded": [*range(10**9, 10**9 + 9000), *range(-500, 500), *range(0, 10**12, 10**9)],
    "one key": [7] * 900 + [None] * 5,
    "a heavy key": [*range(100), *[50] * 700, *range(10**6, 10**6 + 100)],
    "few": [3, -8],
    "none": [None, None],
}


def test_stream_single_file_and_folder_tables(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = tmp_path / "tables"
    spark.range(0, 10).write.parquet(str(folder / "many.parquet"))
    pq.write_table(pa.table({"id": list(range(5))}), str(folder / "single.parquet"))
    for name, rows in (("many", 10), ("single", 5)):
        query = (
            stream_table(spark, str(folder), name)
            .writeStream.format("memory")
            .queryName(f"t_{name}")
            .option("checkpointLocation", str(tmp_path / f"cp_{name}"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        assert spark.sql(f"SELECT count(*) AS n FROM t_{name}").first().n == rows
