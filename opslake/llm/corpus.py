"""Readers for corpus tables and tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from opslake.errors import NotFoundError
from opslake.sources.exports import read_export
from opslake.sources.schemas import Export

DOCUMENTS = Export(
    name="documents",
    schema="doc_id bigint, text string, lang string, source string, n_chars bigint",
    key=("doc_id",),
)
PAGES = Export(
    name="pages", schema="page_id bigint, url string, html string", key=("page_id",)
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from `data_dir`."""
    return read_export(spark, data_dir, DOCUMENTS, spread=True)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the web pages table from `data_dir`."""
    return read_export(spark, data_dir, PAGES, spread=True)


def tokenizer_file(name: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against `$TOKENIZER_DIR`."""
    path = Path(os.environ.get("TOKENIZER_DIR", ""), name)
    if not path.is_file():
        raise NotFoundError(
            f"there is no tokenizer at {path}; give its path or set TOKENIZER_DIR"
        )
    return path.read_bytes()
