"""An interpretable quality filter: two fixed rules followed by a learned decision list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.llm.decision_list import DecisionList, learn_decision_list
from mostrador.llm.labelled import MAX_EXAMPLES, collect_training_examples
from mostrador.llm.rows import unwrap_rows, wrap_rows
from mostrador.llm.text_statistics import (
    COUNTS,
    RATIOS,
    statistics_vector,
    text_statistics,
)

FEATURES = ["n_words", *RATIOS]


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn a decision list over text statistics to reject documents labelled with `quality` 0.

    Uses at most `max_examples` labelled documents. If there are none, the list accepts everything.
    """
    feature_vector = statistics_vector("text", FEATURES)
    matrix, targets = collect_training_examples(
        docs, labels, feature_vector, len(FEATURES), max_examples
    )
    return learn_decision_list(dict(zip(FEATURES, matrix.T)), targets)


def apply_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add full-text count statistics, `base_failed`, `kept` and `rejected_by` to every row.

    `base_failed` flags texts with fewer than `min_words` words or more than `max_repeat_percent`
    of their words in repeated windows. `kept` is false for those and otherwise set by `rules`;
    `rejected_by` describes the first matching learned rule. No shuffle is required.

    Rows are evaluated independently, so duplicates and null ids pass through. A null or empty text
    has all counts 0 and is rejected. Input columns with the same names as added ones are replaced.
    """
    docs_with_stats = wrap_rows(docs, statistics=text_statistics("text"))
    statistics = F.col("statistics")
    base_failed = (statistics.n_words < min_words) | (
        100 * statistics.n_repeat_words > max_repeat_percent * statistics.n_words
    )
    return unwrap_rows(
        docs_with_stats,
        **{name: statistics[name] for name in COUNTS},
        base_failed=base_failed,
        kept=~base_failed & rules.verdict(statistics),
        rejected_by=rules.reason(statistics),
    )
