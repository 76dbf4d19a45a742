"""Streams that go on: new model versions between batches, and tables that are compacted."""

from __future__ import annotations

import json
import shutil
import time

import pytest
from liftmart.streaming import rollups


def _land(folder, name, values):
    folder.mkdir(exist_ok=True)
    lines = "\n".join(json.dumps({"customer_id": f"{name}{k}", "x": value, "z": value}) for k, value in enumerate(values))
    (folder / f".{name}").write_text(lines + "\n")
    (folder / f".{name}").rename(folder / f"{name}.json")


def test_compacted_tables_read_like_their_history(spark, tmp_path):
    table, other = str(tmp_path / "table"), str(tmp_path / "plain")
    compacting, plain = rollups.batch_writer(table, ["k"], compact_every=3), rollups.batch_writer(other)
    for batch in range(8):
        rows = spark.createDataFrame([(k, batch) for k in range(batch, 12, batch + 1)], "k long, n long")
        for write in (compacting, plain):
            write(rows, batch)
            write(rows, batch)  # replayed after a restart
        current = [sorted(map(tuple, rollups.current_rows(spark, path, ["k"]).collect())) for path in (table, other)]
        assert current[0] == current[1]
    for batch in range(6):
        shutil.rmtree(f"{table}/batch_id={batch}")  # stored rows have taken their place
    assert sorted(map(tuple, rollups.current_rows(spark, table, ["k"]).collect())) == current[1]
