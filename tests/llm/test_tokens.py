"""Ids and decoded texts against the tokenizers library."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridpulse.llm import packing, tokens

# Made-up texts with white space, marks and scripts that are easy to split wrongly.
TEXTS = [
    "", " ", "  ", " a", "a ", "a  b", "a \n b\r\n\tc", "don't 'll we'll's", "aaaaaaaaaaaa", "日本語 テスト 12٣",
    "<|endoftext|>", "x<|endoftext|> y <|endoftext|><|endoftext|>", "<|endoftext", "a\x1c b\x85 c d　e", "🙂🙂 é\x00",
    "ab " * 5000, "#" * 3000, " " * 200_000 + "x",
]


@pytest.fixture(scope="module")
def path():
    return tokens.vocabulary_path("byte_bpe_50k.json", os.environ["TOKENIZER_DIR"])


def test_equal_to_the_library(spark, small_dir, path):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").limit(150).collect()]
    library = Tokenizer.from_file(path)
    df = spark.createDataFrame([*enumerate(texts), (-1, None), (-1, None)], "doc_id long, text string")
    packed = tokens.decode(tokens.encode(df, path), path).withColumn("fast", packing.token_ids("text", path))
    rows = packed.select("*", tokens.token_count("ids").alias("n")).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.fast == row.ids
        assert row.n == len(want)
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_empty_table_and_existing_column(spark, path):
    df = spark.createDataFrame([], "ids string, text string")
    assert tokens.encode(df, path).dtypes == [("ids", "binary"), ("text", "string")]
    assert tokens.encode(df, path).collect() == []
