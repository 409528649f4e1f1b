"""Synthetic PII training examples for unannotated corpora whose real PII should not be copied.

Random PII values and hard negatives (similar-looking non-PII) are inserted into corpus passages, with and
without context keywords. Annotated texts, if available, can supplement or replace these examples.
"""

import math
import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachmart.llm.checksums import iban_remainder, passes_luhn
from reachmart.llm.frames import bounded_sample, map_batches, sanitize_utf8
from reachmart.llm.pii_candidates import CUES, OTHER_CUES
from reachmart.session import materialize_as_table

NUM_EXAMPLES = 12_000
MAX_CONTEXT_DOCUMENTS = 1_000

_PASSAGE_CHARACTERS = 60
_CUE_SEPARATORS = (" ", ": ", " number ", " no. ", " is ")

# Template placeholders: # is a digit, N a digit from 2 to 9, H a hex digit, L a letter and ? a check digit.
# PII formats need no context keyword, ambiguous formats are PII only after one, and non-PII formats never are.
_PII_FORMATS = {
    "email": (
        "LLLL [at] LLLLL [dot] com",
        "LLL.LL##(at)LLLLLL(dot)org",
        "LLLLL[at]LLLL.net",
        "LLéL@LLLLLL.fr",
    ),
    "ip": (
        "2001:db8:HHHH:HHH:HHHH:HHHH:HH:HHHH",
        "2001:db8::HHHH:HHH",
        "2001:db8:HH::HHHH",
        "fe80::HHHH:HHHH:HHHH",
    ),
    "card": (
        "4###.####.####.###?",
        "5N##.####.####.###?",
        "4###########?",
        "4##############?",
        "37## ###### ####?",
    ),
    "phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N ## ## ## ##",
        "0N# #### ####",
        "+1 (N##) N##-####",
    ),
    "ssn": (
        "1##-N#-N###",
        "4##-N#-N###",
        "5##-#N-###N",
        "2##-N#-#N##",
        "0N#-#N-N###",
        "3##-N#-##N#",
    ),
    "iban": (
        "DE?? #### #### #### #### ##",
        "GB??BANK##############",
        "FR?? #### #### #### #### #### ###",
    ),
}
_AMBIGUOUS_FORMATS = {
    "card": ("4###############", "5### #### #### ####"),
    "phone": ("N##N######", "N##-####", "0N##/######", "N## ### ###", "0N#########"),
    "ssn": ("1##N#N###", "4## N# N###", "5###N###N"),
}
_NON_PII_FORMATS = (
    "20##-0N-1#",
    "1#.0N.20##",
    "0N/1#/20##",
    "19##-20##",
    "1#:3#:4#",
    "HH:HH:HH:HH:HH:HH",
    "978-#-###-#####-#",
    "N.###.###",
    "N# ### ###",
    "N#.######",
    "#.##.####.###",
    "N#### ### ## ####",
    "## ## ## ## ## ## ## ##",
    "19## 19## 20## 20##",
    "N####-####",
    "N######",
    "1#########",
    "N###########",
    "1############",
    "################",
    "N#################",
    "HHHHa#########bHHHHHHHHHHH",
    "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH",
    "AB## #### #### ####",
    "LLLLL@N.#.##",
    "LLL::add",
)
_PLACEHOLDERS = {
    "#": "0123456789",
    "N": "23456789",
    "H": "0123456789abcdef",
    "L": "abcdefghijklmnopqrstuvwxyz",
}


def synthesize_examples(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    examples: int = NUM_EXAMPLES,
    max_documents: int = MAX_CONTEXT_DOCUMENTS,
) -> DataFrame:
    """Generate about ``examples`` rows of ``text`` and ``spans``, using up to ``max_documents`` documents as context.

    The output is deterministic for a given input. If the input is empty, values have no surrounding passage.
    """
    corpus_df = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    contexts_df = bounded_sample(corpus_df, "id", max_documents).select(
        F.xxhash64("id"), sanitize_utf8("text")
    )
    empty_context_df = documents.sparkSession.range(1, numPartitions=1).withColumn(
        "text", F.lit("")
    )
    contexts_df = materialize_as_table(
        empty_context_df.union(contexts_df).toDF("seed", "text")
    )
    examples_per_context = math.ceil(examples / contexts_df.count())
    schema = StructType.fromDDL(
        "text string, spans array<struct<kind: string, start: long, end: long>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeded_contexts = [
                (random.Random(row["seed"]), row["text"]) for row in batch.to_pylist()
            ]
            rows = [
                _generate_example(rng, context)
                for rng, context in seeded_contexts
                for _ in range(examples_per_context)
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return map_batches(contexts_df, generate_batches, schema)


def _generate_example(rng: random.Random, context: str) -> dict:
    """Insert one synthetic value, or occasionally two consecutive values, into a passage of ``context``."""
    insert_pos = context.rfind(" ", 0, rng.randrange(len(context) + 1)) + 1
    text = context[max(0, insert_pos - _PASSAGE_CHARACTERS) : insert_pos]
    spans = []
    for _ in range(rng.choice((1, 1, 1, 2))):
        kind, cues, template = _sample_case(rng)
        text += rng.choice(cues) + rng.choice(_CUE_SEPARATORS) if cues else ""
        value = _fill_placeholders(rng, template)
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value + rng.choice((" ", " ", ". ", ", ", "\n"))
    return {
        "text": text + context[insert_pos : insert_pos + _PASSAGE_CHARACTERS],
        "spans": spans,
    }


def _sample_case(rng: random.Random) -> tuple[str | None, tuple[str, ...], str]:
    """Sample a PII kind (None for a negative example), its possible context keywords and a format template."""
    if (random_value := rng.random()) < 0.4:
        kind = rng.choice(list(_PII_FORMATS))
        if kind in _AMBIGUOUS_FORMATS and rng.random() < 0.15:
            return None, OTHER_CUES, rng.choice(_PII_FORMATS[kind])
        return kind, rng.choice((CUES[kind], ())), rng.choice(_PII_FORMATS[kind])
    if random_value < 0.7:
        kind = rng.choice(list(_AMBIGUOUS_FORMATS))
        cues = rng.choice((CUES[kind], OTHER_CUES, ()))
        return (
            kind if cues == CUES[kind] else None,
            cues,
            rng.choice(_AMBIGUOUS_FORMATS[kind]),
        )
    return None, rng.choice((OTHER_CUES, ())), rng.choice(_NON_PII_FORMATS)


def _fill_placeholders(rng: random.Random, template: str) -> str:
    value = "".join(
        rng.choice(_PLACEHOLDERS.get(character, character)) for character in template
    )
    if "??" in value:
        return value.replace(
            "??",
            f"{98 - iban_remainder(value.replace('??', '00').replace(' ', '')):02d}",
        )
    if value.endswith("?"):
        digits = re.sub("[^0-9]", "", value)
        return value[:-1] + next(
            digit for digit in "0123456789" if passes_luhn(digits + digit)
        )
    return value
