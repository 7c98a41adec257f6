"""Configuration shared by the named queries and the corpus pipeline."""

from pyspark.sql import Column

from civiclake.llm.mixing import Margin
from civiclake.llm.tokens import Vocabulary

# Fraction of corpus tokens to include in the mixture.
MIX_FRACTION = 0.5


def mix_margins(topic: Column | str) -> list[Margin]:
    """Return margins that rebalance sources strongly, and languages and topics mildly."""
    return [
        Margin("source", exponent=0.3),
        Margin("lang", exponent=0.7),
        Margin(topic, exponent=0.7),
    ]


def packing_vocabulary() -> Vocabulary:
    """Load the byte-level BPE vocabulary used for training sequences."""
    return Vocabulary.from_file("byte_bpe_50k.json", end_id=0)
