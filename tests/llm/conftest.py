"""Python workers import the library from this checkout."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session", autouse=True)
def workers_find_the_library(spark):
    spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(
        [str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")]
    )


@pytest.fixture
def docs(spark):
    """Makes a documents table of (id, text) rows, with columns whose names clash with those of results."""

    def make(rows):
        schema = "doc_id LONG, text STRING, id STRING, score STRING, spans STRING, label STRING, component STRING"
        return spark.createDataFrame([(i, t, *["x"] * 5) for i, t in rows], schema)

    return make
