"""A learned document-type classifier to replace the keyword rule.

A Spark ML pipeline: words of the text (lower-cased, split on anything that is not a
letter or digit of any script) and the 6- and 7-letter pieces of each word, two binary
bags over bounded vocabularies, and a multinomial logistic regression with an L1 penalty.
Word pieces let the model see a type word inside a longer one ("misreported"), as a
substring rule does.  The penalty keeps the few words that
decide a type and drops the many that do not, which is what the keyword rule's behaviour
needs: a type is signalled by a word's presence, and by another's absence (a receipt never
mentions "invoice", since the rule would have called it an invoice).

Everything scales with the store: tokenising and counting are per-row transforms and an
aggregation, and the regression's gradients are tree-aggregated across partitions.  Only
the fitted vocabulary (at most ``vocab_size`` words) and the coefficient matrix (labels x
vocabulary) reach the driver, both bounded by parameters, not by the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (CountVectorizer, IndexToString, RegexTokenizer, SQLTransformer,
                                StringIndexer, VectorAssembler)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanyard.config import DOCUMENT_TYPES

# Word characters: letters and digits of any script; anything else separates words.
WORD_SPLIT = "[^\\p{L}\\p{N}]+"


def labelled_documents(store: DataFrame) -> DataFrame:
    """Stored documents whose type can teach or test a model: ok, typed, with text."""
    return store.where((F.col("status") == "ok")
                       & F.col("document_type").isin(*DOCUMENT_TYPES)
                       & F.col("extracted_text").isNotNull()
                       & (F.col("extracted_text") != ""))


def held_out(id_col: Column, every: int = 5) -> Column:
    """Rows kept back for testing: ids divisible by ``every``."""
    return (id_col % every) == 0


def _pieces(n: int) -> str:
    """SQL for the distinct n-letter pieces of every word in ``words`` (short words whole)."""
    return ("flatten(transform(words, w -> transform(sequence(1, greatest(length(w) - "
            f"{n} + 1, 1)), i -> substring(w, i, {n}))))")


def type_pipeline(reg: float = 0.02, min_docs: int = 2, vocab_size: int = 1 << 18,
                  max_iter: int = 40) -> Pipeline:
    """Unfitted pipeline from (document_type, extracted_text) to a type model."""
    return Pipeline(stages=[
        StringIndexer(inputCol="document_type", outputCol="label"),
        RegexTokenizer(inputCol="extracted_text", outputCol="words", pattern=WORD_SPLIT,
                       toLowercase=True),
        SQLTransformer(statement=f"SELECT *, array_distinct(concat({_pieces(6)}, {_pieces(7)}))"
                                 " AS pieces FROM __THIS__"),
        CountVectorizer(inputCol="words", outputCol="word_bag", binary=True,
                        minDF=float(min_docs), vocabSize=vocab_size),
        CountVectorizer(inputCol="pieces", outputCol="piece_bag", binary=True,
                        minDF=float(min_docs), vocabSize=vocab_size),
        VectorAssembler(inputCols=["word_bag", "piece_bag"], outputCol="features"),
        LogisticRegression(family="multinomial", regParam=reg, elasticNetParam=1.0,
                           maxIter=max_iter),
    ])


def train(docs: DataFrame, **params) -> PipelineModel:
    """Fit the type model on ``docs`` (document_type, extracted_text)."""
    return type_pipeline(**params).fit(docs.select("document_type", "extracted_text"))


def predict(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """(id, predicted_type) for each of ``docs`` (id, extracted_text)."""
    labels = model.stages[0].labels
    scored = model.transform(docs.select("id", "extracted_text"))
    named = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    return named.transform(scored).select("id", "predicted_type")


def learned_document_type(store: DataFrame, every: int = 5, **params) -> DataFrame:
    """Train on labelled rows whose id is not divisible by ``every``; label the rest."""
    labelled = labelled_documents(store).select("id", "document_type", "extracted_text")
    model = train(labelled.where(~held_out(F.col("id"), every)), **params)
    return predict(model, labelled.where(held_out(F.col("id"), every)))
