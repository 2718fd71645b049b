"""Line-first cleaning: judge each line, drop those that fail, reject texts that lose too much.

Lines fail for their punctuation (clutter of symbols or exclamation marks, or
no end of a sentence), as navigation (items between separators), as repetition
of few words, or as boilerplate.  A document is rejected if it has too few
words, repeats itself, or keeps too small a part of its text.

Lines without words never count.  A missing or empty text has no words and is
rejected.  Each row is judged by itself, so ties, repeats and other columns
make no difference.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.llm.frames import SPACE, table, text_or_empty

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Most percent of words that may lie in three-word windows that the text repeats.
MOST_REPEATED = 50
#: Least percent of a text's characters in words that its good lines must hold.
LEAST_KEPT = 60

_NO_WORD = re.compile(rf"^[{SPACE}]*$")
_BLANKS = " \t\n\x0b\x0c\r"
_SENTENCE_END = tuple(".!?:;…\"'”’»)]。！？")
#: Phrases of lines that are about the site or its licence rather than the subject.
_BOILERPLATE = re.compile(
    r"all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|accept (?:all )?cookies|javascript is disabled"
    r"|subscribe to our newsletter|click here|share (?:this )?on (?:facebook|twitter)|(?:released|licensed) under the .{0,40}licen[sc]e",
    re.IGNORECASE)

_VERDICT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "kept_chars long, base_failed boolean, kept boolean, cleaned string")


def line_fault(line: str, words: list[bytes]) -> str | None:
    """Why a line with these words fails, or None."""
    n = len(words)
    if n >= 4 and 5 * line.count("|") >= n:
        return "navigation"
    if 4 * (sum(map(line.count, SYMBOLS)) + line.count("!")) > n + 4:
        return "clutter"
    if n >= 10 and 4 * len(set(words)) < n:
        return "repetition"
    if 4 <= n <= 30 and not line.rstrip().endswith(_SENTENCE_END):
        return "unfinished"
    if n <= 40 and _BOILERPLATE.search(line):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts, total, covered = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def judge(text: str) -> tuple:
    """The values of one text, in the order of _VERDICT."""
    words = text.encode().split()  # bytes split at ASCII white space only
    chars = len(text) - sum(map(text.count, _BLANKS))
    seen, repeats, good, kept_chars = set(), 0, [], 0
    for line in text.split("\n"):
        if _NO_WORD.match(line):
            continue
        repeats += line in seen
        seen.add(line)
        if line_fault(line, line.encode().split()) is None:
            good.append(line)
            kept_chars += len(line) - sum(map(line.count, _BLANKS))
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MOST_REPEATED * len(words)
    kept = not failed and 100 * kept_chars >= LEAST_KEPT * chars
    return (len(words), chars, sum(map(text.count, SYMBOLS)), repeats, repeated, kept_chars, failed, kept, "\n".join(good))


def _judge(texts: pa.Array) -> pa.Array:
    names = [part.split()[0] for part in _VERDICT.split(", ")]
    values = list(zip(*(judge(text.as_py()) for text in texts), strict=True)) or [[]] * len(names)
    types = [pa.int64()] * 6 + [pa.bool_()] * 2 + [pa.string()]
    return pa.StructArray.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], names)


def judge_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with counts, verdicts and the text that is left in ``cleaned``."""
    return docs.select("doc_id", F.arrow_udf(_judge, _VERDICT)(text_or_empty()).alias("v")).select("doc_id", "v.*")


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts for all ``documents``."""
    return judge_documents(table(spark, folder, "documents")).drop("cleaned")
