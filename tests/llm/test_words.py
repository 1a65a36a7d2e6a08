import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_docs_df, fold, split_on_whitespace
from tsrisk.llm.tasks import make_text_udf
from tsrisk.llm.words import TokenizedTexts

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAb \n\t\x00é😀", max_size=40), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_words_and_hashes_match_whitespace_split(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [split_on_whitespace(fold(text)) for text in texts]
    all_words = [word for words in expected for word in words]
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert tokenized.strings().to_pylist() == all_words
    trigrams = [
        tuple(words[i : i + 3]) for words in expected for i in range(len(words))
    ]
    for values, hashes in (
        (all_words, tokenized.hashes),
        (trigrams, tokenized.shingles(3)),
    ):
        assert len(set(values)) == len(set(hashes)) == len(set(zip(values, hashes)))


def test_udf_receives_untruncated_texts_in_bounded_batches(spark):
    def describe_batch(texts):
        return {
            "length": [len(text or "") for text in texts.to_pylist()],
            "together": [len(texts)] * len(texts),
        }

    docs_df = make_docs_df(spark, enumerate(["x" * 40] * 30 + [None, "y" * 1000]))
    result_df = docs_df.select(
        make_text_udf("length int, together int", describe_batch, slice_bytes=100)(
            "text"
        ).alias("found")
    )
    rows = result_df.select("found.*").collect()
    assert sorted(row.length for row in rows) == [0, *[40] * 30, 1000]
    assert max(row.together for row in rows) <= 4
