import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts, numbered from 0."""

    def build(texts):
        rows = [(i, t, "en", f"src{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")

    return build


@pytest.fixture(scope="session")
def tables(tmp_path_factory):
    """Write named DataFrames as <name>.parquet under a new folder and return its path."""

    def write(**frames):
        root = str(tmp_path_factory.mktemp("tables"))
        for name, frame in frames.items():
            frame.write.parquet(f"{root}/{name}.parquet")
        return root

    return write

