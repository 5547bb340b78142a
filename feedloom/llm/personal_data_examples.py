"""A small synthetic training set for the tagger, for users without labelled data of their own.

Every value is generated from a template. The tagger sees only word shapes and cue words, so random letters work as
well as real names.
"""

from __future__ import annotations

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from feedloom.llm.personal_data import SPANS_TYPE

# The placeholders word, Word, Z, 9 and hex expand to a random word, capitalised word, uppercase letter, digit and
# four hex digits. The markers « and » delimit the personal data.
TEMPLATES = {
    "email": (
        "«word@word.word»",
        "«word.word@word.word»",
        "«word.99@word9.word.word»",
        "«Word.Word@word.word.word»",
        "«word_word9@word-word.word»",
        "«word [at] word [dot] word»",
        "«word.word (at) word.word»",
        "«word[at]word[dot]word»",
        "«word99 (at) word (dot) word (dot) word»",
    ),
    "ip": (
        "«999.999.9.99»",
        "«99.999.99.999»",
        "«99.9.9.999»",
        "«999.99.999.99»",
        "«999.999.999.999»",
        "«hex:hex:hex:hex:hex:hex:hex:hex»",
        "«9999:hex::hex:hex:hex»",
        "«9999:hex:hex:hex::hex»",
    ),
    "card": (
        "«9999 9999 9999 9999»",
        "«9999-9999-9999-9999»",
        "«9999999999999999»",
        "«9999 999999 99999»",
    ),
    "phone": (
        "«+9 (999) 999-9999»",
        "«(999) 999-9999»",
        "«999-999-9999»",
        "«999.999.9999»",
        "«+99 99 9999 9999»",
        "«+99 999 9999999»",
        "«+99999999999»",
        "«9-999-999-9999»",
        "Tel. «9999 9999999»",
        "call «999-9999»",
        "Phone: «99 99 99 99 99»",
        "mobile: «9999999999»",
        "tel: «999 999 999»",
    ),
    "national_id": (
        "«999-99-9999»",
        "SSN: «999-99-9999»",
        "ssn «999999999»",
        "passport «Z99999999»",
    ),
    "iban": (
        "«ZZ99 9999 9999 9999 9999 99»",
        "«ZZ99 ZZZZ 9999 9999 9999 99»",
        "«ZZ99999999999999999999»",
        "«ZZ99ZZZZ99999999999999»",
    ),
    "name": (
        "Mr. «Word Word»",
        "Dr. «Word»",
        "Mrs. «Word»",
        "Prof. «Word Z. Word»",
        "Frau «Word-Word»",
        "Name: «Word Word»",
    ),
}
PROSE_TEMPLATES = ("word",) * 8 + (
    "word,",
    "word.",
    "word. Word",
    "Word",
    "Word,",
    "Word.",
    "Word. Word",
    "Word. Z. Word",
    "Word Z. Word",
    "Z word",
    "Z.",
    "Z,",
    "ZZZ",
    "ZZZ. ZZ",
    "ZZZ, ZZ Z",
)
# Hard negatives: lookalikes and other unusual tokens that are not personal data.
HARD_NEGATIVE_TEMPLATES = (
    "9",
    "99",
    "999",
    "9999",
    "99999",
    "9999999",
    "9999999999",
    "9.9",
    "9.9.",
    "9.9.9",
    "v9.99.9",
    "99.99",
    "9,999",
    "9,999,999",
    "999.999",
    "99%",
    "$99.99",
    "9999-99-99",
    "99/99/9999",
    "99.99.9999",
    "9999-9999",
    "99-99",
    "99:99",
    "99:99:99",
    "9999-99-99Z99:99:99Z",
    "(9999)",
    "(99)",
    "[99]",
    "(c) 9999",
    "9999 9999",
    "99 999",
    "9 9 99 9",
    "Word Word",
    "Word Word Word",
    "Word 99, 9999",
    "ZZZ",
    "ZZ ZZ-ZZ 9.9.",
    "ZZZZZ!! ZZZ!!",
    "ZZ99",
    "word9",
    "word-word",
    "word_word",
    "word'word",
    "word.word",
    "WordWord",
    "word: word",
    'word = "hexhexhexhexhexhexhexhexhexhex"',
    "hexhexhexhexhexhexhexhex",
    "hexhex-hex-hex-hex-hexhexhex",
    "word://word.word.word/word/9999",
    "@word",
    "#word",
    "word### word$$$",
    "word%%% word&&& word***",
    "word,*** Word###",
    "| word | Word. |",
    "-",
    "&",
    "(word)",
    '"word"',
    "word?",
    "word!",
    "word::word",
    "call word",
    "phone word",
    "passport word",
    "Dr. word",
)


def _fill_template(template: str, rng: Random) -> str:
    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 8)))

    generators = {
        "9": lambda: rng.choice(string.digits),
        "word": random_word,
        "Word": lambda: random_word().capitalize(),
        "Z": lambda: rng.choice(string.ascii_uppercase),
        "hex": lambda: f"{rng.getrandbits(16):04x}",
    }
    return re.sub("|".join(generators), lambda match: generators[match[0]](), template)


def _generate_example(rng: Random) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = "", []
    for _ in range(rng.randint(1, 9)):
        draw = rng.random()
        if draw < 0.15:
            kind = rng.choice(list(TEMPLATES))
            prefix, value, _ = re.split(
                "[«»]", _fill_template(rng.choice(TEMPLATES[kind]), rng)
            )
            text += prefix + value
            spans.append((kind, len(text) - len(value), len(text)))
            text += rng.choice(("", "", "", ",", ".")) + " "
        else:
            text += (
                _fill_template(
                    rng.choice(
                        HARD_NEGATIVE_TEMPLATES if draw < 0.45 else PROSE_TEMPLATES
                    ),
                    rng,
                )
                + " "
            )
    return text.rstrip(), spans


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate lines of `text` with labelled `spans`. The output is deterministic for a given seed."""
    rng = Random(seed)
    return spark.createDataFrame(
        [_generate_example(rng) for _ in range(num_rows)],
        f"text string, spans {SPANS_TYPE}",
    ).coalesce(1)
