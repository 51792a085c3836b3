"""Text analysers as pipeline stages that can be saved: a text column becomes an array of terms.

Every stage works inside the row, so it suits tables and streams alike.  A
model takes any ``Transformer`` with an input and an output column that Spark
can save, such as these two or the tokenizers of ``pyspark.ml.feature``.
"""

from __future__ import annotations

import base64
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgsort.operators.analysis import lemmatized, train_token_array

# Most pairs of a lemma table that are read on the driver and sent to tasks.
LEMMA_LIMIT = 1_000_000


class _Analyzer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, inputCol: str, outputCol: str, **values):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, **{k: v for k, v in values.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), self.terms(dataset[self.getInputCol()]))


class TextAnalyzer(_Analyzer):
    """The training analyser: lower-case, tokenise, drop stop words, reduce nouns to their lemma.

    ``lemmas`` maps tokens to lemmas (see :func:`lemma_dictionary`).  Null text has no terms.
    """

    stopWords = Param(Params._dummy(), "stopWords", "tokens that are dropped")
    lemmas = Param(Params._dummy(), "lemmas", "lemmas by token; other tokens stay as they are")

    def __init__(self, stopWords: list[str] | None = None, lemmas: dict[str, str] | None = None,
                 inputCol: str = "text", outputCol: str = "terms"):
        super().__init__(inputCol, outputCol, stopWords=stopWords or [], lemmas=lemmas or {})

    def terms(self, text: Column) -> Column:
        return lemmatized(train_token_array(text, self.getOrDefault(self.stopWords)), self.getOrDefault(self.lemmas))


class FunctionTokenizer(_Analyzer):
    """Terms from any Python function that turns a text into a list of tokens.

    The function is saved with the stage, by value, and runs again after
    loading in any process that has the packages it imports.  As with any saved
    code, load only models that you trust.  Null text has no terms, and the
    function isn't called for it.
    """

    function = Param(Params._dummy(), "function", "the pickled function, as text")

    def __init__(self, function=None, inputCol: str = "text", outputCol: str = "terms"):
        super().__init__(inputCol, outputCol, function=_pickled(function) if function else None)

    def terms(self, text: Column) -> Column:
        pickled = self.getOrDefault(self.function)

        @F.arrow_udf("array<string>")
        def tokenize(texts: pa.Array) -> pa.Array:
            function = cloudpickle.loads(base64.b64decode(pickled))
            return pa.array([[] if t is None else list(function(t)) for t in texts.to_pylist()], pa.list_(pa.string()))

        return tokenize(text)


def _pickled(function) -> str:
    """The function with the module that defines it, so that it can be restored where that module is missing."""
    module = sys.modules.get(getattr(function, "__module__", None) or "")
    by_value = module is not None and module.__name__ not in {*sys.stdlib_module_names, "__main__"}
    if by_value:
        cloudpickle.register_pickle_by_value(module)
    try:
        return base64.b64encode(cloudpickle.dumps(function)).decode()
    finally:
        if by_value:
            cloudpickle.unregister_pickle_by_value(module)


def lemma_dictionary(lemmas: DataFrame, limit: int = LEMMA_LIMIT) -> dict[str, str]:
    """A lemma table (``token, lemma``) as a dictionary; its size depends on the word lists only."""
    rows = lemmas.select("token", "lemma").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} lemmas; refusing to bring them to the driver")
    return dict(sorted(map(tuple, rows)))
