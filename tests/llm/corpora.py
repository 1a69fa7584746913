"""Small synthetic corpora for the tests."""

import random
import re
from collections import Counter
from itertools import accumulate

from riskdesk.workspace import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"


class TextGenerator(random.Random):
    """Generates random text with Zipf-like word frequencies, as in natural language."""

    def __init__(self, seed=0, alphabet="bdfgklmnprstaeiou", vocab_size=4000):
        super().__init__(seed)
        candidates = (
            "".join(self.choices(alphabet, k=self.randint(3, 9)))
            for _ in range(vocab_size)
        )
        self.vocabulary = list(dict.fromkeys(candidates))
        self._reached = list(
            accumulate(1 / (rank + 3) for rank in range(len(self.vocabulary)))
        )

    def words(self, num_words):
        return self.choices(self.vocabulary, cum_weights=self._reached, k=num_words)

    def text(self, num_words):
        return " ".join(self.words(num_words))

    def edited(self, text, num_edits):
        """Return the text after `num_edits` random word substitutions, deletions or insertions."""
        words = text.split()
        for _ in range(num_edits):
            pos = self.randrange(len(words))
            words[pos : pos + 1] = self.choice(
                [[], self.words(1), [words[pos], *self.words(1)]]
            )
        return " ".join(words)


def create_documents_df(spark, texts):
    return create_small_dataframe(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def add_conflicting_columns(df, *names):
    """Add sentinel columns whose names could collide with an operator's temporary columns."""
    names = ("row", "count", "key", "_key", "a.b", *names)
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def assert_columns_unchanged(result_df, input_df):
    sentinel_columns = [
        name for name, value in input_df.first().asDict().items() if value == "mine"
    ]
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert {row[name] for row in result_df.collect() for name in sentinel_columns} == {
        "mine"
    }


def count_shingles(text, width=5):
    words = re.findall(r"[^\W_]+", text.lower())
    starts = range(max(1, len(words) - width + 1)) if words else []
    return Counter(tuple(words[start : start + width]) for start in starts)


def weighted_jaccard_similarity(left, right):
    """Return the weighted Jaccard similarity of two multisets."""
    return (left & right).total() / max(1, (left | right).total())
