"""Synthetic test texts: prose in artificial languages and edge-case strings."""

from random import Random

import pyarrow as pa
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "north": "sk vø rn gj ål ost hei kj".split(),
    "south": "la mi co ra ñe ta io que".split(),
    "east": "ка ро жи ну ще вы ля до".split(),
}
EDGE_CASE_TEXTS = [
    "",
    " ",
    "\n\n \t",
    "a",
    "It's  two   spaces,\r\nthey'll say \n\n and\tso on;\r ",
    "no\N{NO-BREAK SPACE} break\N{EM SPACE}\n wide\N{IDEOGRAPHIC SPACE}  x \x1c y\x85 z",
    "日本語のテキスト、空白なし。😀👍🏽 e\N{COMBINING ACUTE ACCENT} İstanbul ΟΔΟΣ \x00",
    "<|endoftext|> <s> <unk> <0x41> ▁mark ▁ ▁▁ 1234567 3.14",
    "x" * 3000,
]
# Short texts rich in characters that tokenizers and word splitters tend to handle differently.
EDGE_CASE_TEXT_STRATEGY = strategies.text(
    strategies.sampled_from(" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'stheÉß▁1.;日😀"),
    max_size=30,
) | strategies.text(strategies.characters(max_codepoint=0x7FF), max_size=30)


def generate_words(seed: int, num_words: int, language: str = "south") -> list[str]:
    """Generate `num_words` random words of one to five syllables."""
    rng = Random(seed)
    lengths = [rng.randint(1, 5) for _ in range(num_words)]
    return ["".join(rng.choices(SYLLABLES[language], k=length)) for length in lengths]


def prose(seed: int, num_words: int, language: str = "south") -> str:
    """Generate a text of `num_words` words, with one sentence per line."""
    words = generate_words(seed, num_words, language)
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


def create_texts_df(
    spark: SparkSession, texts: list[str | None], **constants: object
) -> DataFrame:
    """Create a DataFrame of texts with zero-based `doc_id`s and optional constant columns."""
    columns = {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    constant_columns = {
        name: pa.repeat(value, len(texts)) for name, value in constants.items()
    }
    return spark.createDataFrame(pa.table(columns | constant_columns))
