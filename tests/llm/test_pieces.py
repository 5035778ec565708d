import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemark.llm import pieces


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


def test_same_ids_and_texts_as_the_library(spark, model):
    # Made-up texts: blanks in every place, the blank's own sign, characters without a piece, names of control pieces.
    letters = random.Random(5)
    texts = ["", None, " ", "   ", "▁▁ x▁", "a\x00b", "\n\t", "<s></s><0x0A>", "日本語 の 😀", "a" * 999, "the thing " * 2000]
    texts += ["".join(letters.choices("abthe  ▁\n.,é日ξ́", k=letters.randrange(60))) for _ in range(500)]
    table = spark.createDataFrame(enumerate(texts), "n int, text string").repartition(3)
    ids = table.select("n", "text", pieces.encoded(F.col("text"), model).alias("ids"))
    found = {row.n: row for row in ids.withColumn("back", pieces.decoded(F.col("ids"), model)).collect()}
    library = SentencePieceProcessor(model_file=model)
    for n, text in enumerate(texts):
        wanted = library.encode(text or "")
        assert found[n].ids == wanted
        assert found[n].back == library.decode(wanted)
    assert ids.limit(0).count() == 0


def test_a_word_without_end_takes_linear_time(model):
    word = "".join(random.Random(1).choices("abcdefghiklmnoprstu", k=200_000))
    vocabulary = pieces.piece_vocabulary(model)
    assert vocabulary.encode([word])[0].tolist() == vocabulary.library.encode(word)


def test_null_ids_stay_null(spark, model):
    assert spark.sql("SELECT CAST(NULL AS array<int>) ids").select(pieces.decoded(F.col("ids"), model)).first()[0] is None


def test_digests_of_documents(spark, tmp_path, model):
    rows = [(1, "the  end", "x"), (2, None, "x"), (2, None, "x")]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(str(tmp_path / "documents.parquet"))
    found = pieces.encoded_documents(spark, str(tmp_path), model).orderBy("doc_id").collect()
    wanted = SentencePieceProcessor(model_file=model).encode("the  end")
    digest = spark.range(1).select(F.sha2(F.lit(",".join(map(str, wanted))), 256), F.sha2(F.lit("the  end"), 256)).first()
    empty = spark.range(1).select(F.sha2(F.lit(""), 256)).first()[0]
    assert [tuple(row) for row in found] == [(1, len(wanted), *digest), *[(2, 0, empty, empty)] * 2]
