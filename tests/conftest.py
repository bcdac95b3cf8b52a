import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    s = (SparkSession.builder.master("local[*]")
         .appName("catfold-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.driver.memory", "4g")
         .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="catfold-tests-"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture(scope="session")
def tokenizer_ranks() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()


@pytest.fixture()
def scratch(spark):
    from catfold.session import run_dir
    return run_dir(spark, "tests")


@pytest.fixture()
def tables(spark, scratch):
    """Writes made-up rows (dicts; missing columns are NULL) as tables of one root folder."""
    from catfold.sources.schemas import SCHEMAS

    def write(**named):
        for name, rows in named.items():
            schema = SCHEMAS[name]
            data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
            spark.createDataFrame(data, schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch
    return write
