"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.functions import lit

CONFLICTING_COLUMNS = (
    "block bucket keys score label quality toxic fingerprint component_id item_id ids start length"
).split()
SYLLABLES = "ka lo mi ren tu sa vo né dri pel qua zo ñu ber ith on".split()
VOCABULARY = [
    "".join(random.Random(rank).choices(SYLLABLES, k=1 + min(3, rank // 12)))
    for rank in range(3000)
]
WEIGHTS = [1 / (rank + 2) for rank in range(len(VOCABULARY))]


def generate_text(seed, num_words):
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    return " ".join(random.Random(seed).choices(VOCABULARY, WEIGHTS, k=num_words))


def replace_random_words(text, seed, num_edits):
    """Replace ``num_edits`` random words in ``text`` with unique out-of-vocabulary words."""
    words = text.split(" ")
    for pos in random.Random(seed).sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def split_words(text, lower_case=False):
    """Split ``text`` on ASCII whitespace, optionally lowercasing ASCII letters."""
    case_map = str.maketrans(ascii_uppercase, ascii_lowercase) if lower_case else {}
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def make_edge_case_rows():
    """Build rows with nulls, blanks, extreme ids, duplicates, shared passages and a long text."""
    shared_passage = generate_text(1, 40)
    base_text = generate_text(2, 300)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "Two WORDS"),
        (6, "Ünï cödé 汉字 😀 é \x00 İ ΑΣ " * 9),
        (7, "ünï cödé 汉字 😁 é \x00 İ ΑΣ " * 9),
        (-(2**63), base_text),
        (2**62, base_text),
        (8, base_text.replace(" ", "\n  ")),
        (9, replace_random_words(base_text, 1, 1)),
        (10, replace_random_words(base_text, 2, 12)),
        (11, f"{generate_text(3, 30)} {shared_passage} {generate_text(4, 30)}"),
        (12, f"{shared_passage} {generate_text(5, 9)} {shared_passage}"),
        (13, f"{generate_text(6, 25)} " * 3),
        (14, generate_text(7, 60)),
        (14, generate_text(7, 60)),
        (15, generate_text(8, 60)),
        (15, generate_text(9, 60)),
        (None, generate_text(10, 50)),
        (None, f"{generate_text(11, 20)} {shared_passage}"),
        (16, "a" * 6000),
        (17, "a" * 70 + "b"),
        (18, "ha " * 900),
        (19, "ha " * 30),
        (20, f"{generate_text(12, 40_000)} {shared_passage}"),
    ]


def make_skewed_rows(num_rows=240):
    """Build about a third each of exact duplicates, near duplicates and rows sharing a passage."""
    duplicate_text = generate_text(21, 90)
    base_text = generate_text(22, 200)
    passage = generate_text(23, 25)
    generators = (
        lambda seed: duplicate_text,
        lambda seed: replace_random_words(base_text, seed, 1),
        lambda seed: f"{generate_text(seed, 20)} {passage} {generate_text(-seed - 1000, 20)}",
    )
    doc_ids = random.Random(0).sample(range(100, 10 * num_rows), num_rows)
    return [(doc_id, generators[doc_id % 3](doc_id)) for doc_id in doc_ids]


def create_corpus_df(spark, rows):
    """Create a corpus DataFrame with extra columns that collide with names the operators use."""
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    return docs.select("*", *(lit("other").alias(name) for name in CONFLICTING_COLUMNS))


def order_of(doc_id):
    """Return a sort key that orders null ids last."""
    return float("inf") if doc_id is None else doc_id


def find_duplicate_positions(rows, window):
    """For each (doc_id, sequence) row, return positions in windows also seen under a lower id."""
    min_id_by_window = {}
    for doc_id, sequence in sorted(rows, key=lambda row: order_of(row[0])):
        for start in range(len(sequence) - window + 1):
            min_id_by_window.setdefault(
                sequence[start : start + window], order_of(doc_id)
            )
    return [
        {
            pos
            for start in range(len(sequence) - window + 1)
            if min_id_by_window[sequence[start : start + window]] < order_of(doc_id)
            for pos in range(start, start + window)
        }
        for doc_id, sequence in rows
    ]
