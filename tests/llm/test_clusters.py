"""Every corpus job and pipeline stage, on executors without this package and over tables with more columns."""

import os
import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq

import tallyspark

from conftest import folder

RUN = """
import importlib.util, sys
sys.path.append(sys.argv[1])
import pyarrow as pa
from pyspark.sql import SparkSession
import corpus_pipeline
from tallyspark.llm import jobs

spark = (SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[3]).getOrCreate())
there = lambda batches: (pa.RecordBatch.from_pydict({"x": [importlib.util.find_spec("tallyspark") is not None]}) for _ in batches)
assert not any(r.x for r in spark.range(1).mapInArrow(there, "x boolean").collect())
names = [n for n, f in vars(jobs).items() if getattr(f, "__module__", "") == jobs.__name__ and n[0] != "_"]
for name in names:
    getattr(jobs, name)(spark, sys.argv[2]).write.parquet(f"{sys.argv[3]}/{name}")
docs = spark.read.parquet(sys.argv[2] + "/documents.parquet")
for name, stage in corpus_pipeline.STAGES:
    stage(spark, docs, sys.argv[2]).write.parquet(f"{sys.argv[3]}/{name}")
    result = spark.read.parquet(f"{sys.argv[3]}/{name}")
    assert set(docs.columns) <= set(result.columns) and result.count()
print("done", len(names))
"""


def test_executors_without_the_package(tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in ("documents", "labels", "pages"):
        table = pq.read_table(f"{folder('sf0.001')}/{name}.parquet")
        for column in ("count", "copy", "word", "row", "h", "id"):
            table = table.append_column(column, pa.array(["x"] * len(table)))
        pq.write_table(table, tables / f"{name}.parquet")
    root = os.path.dirname(os.path.dirname(tallyspark.__file__))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", RUN, root, str(tables), str(tmp_path / "out")], cwd=tmp_path, env=env,
                         capture_output=True, text=True)
    assert run.returncode == 0 and "done 13" in run.stdout, run.stderr[-3000:]
