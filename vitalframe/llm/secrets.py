"""Secret scan: known formats, and strings that do not compress in their context.

A password or key is close to random, so a compressor that knows common code
words and the text around it still needs most of the string's bytes.  For each
long string near a word such as "key" or "auth", the scan measures how many
bytes it adds to the compressed surroundings.  Ordinary words, paths and repeated
identifiers add few.
"""

from __future__ import annotations

import functools
import random
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"(?ai)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Long strings that hold a digit and at least four letters, so no dates.
CANDIDATE = re.compile(
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=(?:[0-9+/_=-]*[A-Za-z]){4})[A-Za-z0-9+/_=-]{16,}")
#: What joins the pieces of one secret: the dots of a signed token, the line breaks of a key block, also written as \\n.
JOINT = re.compile(r"\.|\\|[\x20\t]*\r?\n[\x20\t]*")
#: The last line of a key block, which can be short.
LAST_LINE = re.compile(r"(?:\\n|[\x20\t]*\r?\n[\x20\t]*)[A-Za-z0-9+/=]+(?=(?:\\n|\s*)-----END)")
#: Least novelty of a piece beside the others: random base64 text adds about 0.75 there, a list of similar names much less.
MIN_BESIDE = 0.5
SENSITIVE = re.compile(
    r"(?ai)passw|pwd|secret|token|api.?key|private|credential|auth|bearer|access|signature|encrypt|session|\bkey\b")
#: Words that identifiers, settings and paths are made of.
CODE_WORDS = """
import from return class function const let var static public private void string int boolean true false null None
self this config settings environment export default value name user username host port database url http https www
com org json yaml localhost version client server request response header authorization bearer content type application
access key secret api password passwd token session id public ssh rsa begin end certificate connection documentation
chapter section example introduction reference manual guide library module package parameter argument option result
error message number count index table column record file folder path image picture download upload report summary
customer account order product category company service project release update manager handler controller component
template language english german french spanish model information international organization development
""".split()


@functools.cache
def _identifiers() -> bytes:
    """A dictionary trained on identifiers joined from the code words."""
    draw = random.Random(0)
    samples = [draw.choice("_-./ ").join(draw.choices(CODE_WORDS, k=draw.randrange(2, 8))).encode() for _ in range(2000)]
    return zstandard.train_dictionary(4096, samples).as_bytes()


class Scanner:
    def __init__(self, context: int, min_novelty: float):
        known = zstandard.ZstdCompressionDict(_identifiers())
        self.compressor = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False)
        self.context, self.min_novelty = context, min_novelty

    def novelty(self, text: str, start: int, end: int, whole: tuple[int, int] | None = None) -> float:
        """Compressed bytes that the string adds to its surroundings, per byte of it.

        The surroundings are those of ``whole``, if the string is a piece of it: other random pieces
        would teach the compressor their alphabet.
        """
        first, last = whole or (start, end)
        around = text[max(0, first - 4 * self.context):first] + text[last:last + 4 * self.context]
        base = around.encode("utf-8", "replace")
        string = text[start:end].encode("utf-8", "replace")
        return (len(self.compressor.compress(base + string)) - len(self.compressor.compress(base))) / len(string)

    def spans(self, text: str | None) -> list[dict]:
        text = text or ""
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        taken = [(a, b) for a, _, b in found]
        chains: list[list[tuple[int, int]]] = []
        for m in CANDIDATE.finditer(text):
            if chains and JOINT.fullmatch(text, chains[-1][-1][1], m.start()):
                chains[-1].append(m.span())
            else:
                chains.append([m.span()])
        for chain in chains:
            near, done = False, 0
            whole = chain[0][0], chain[-1][1]
            for a, b in chain:
                # A piece shares the sensitive word of the piece before it.
                near = near or bool(SENSITIVE.search(text, max(0, a - self.context), a))
                if (near and a >= done and not any(a < y and x < b for x, y in taken)
                        and self.novelty(text, a, b, whole) >= self.min_novelty
                        and (len(chain) == 1 or self.novelty(text, a, b) >= MIN_BESIDE)):
                    rest = LAST_LINE.match(text, b)
                    done = rest.end() if rest else b
                    found.append((a, 3, done))
        return [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(found)]


def secret_spans(context: int = 40, min_novelty: float = 0.85) -> Callable[[Column], Column]:
    """Function from text to its secrets: kind, start and end in code points, by start.

    Kinds ``assign`` (a value of 8 or more characters given to a password, token
    or key), ``access`` (access key ids), ``hex`` (32 or more hexadecimal digits)
    and ``novel`` (other strings of 16 or more characters that follow a sensitive
    word within ``context`` characters, or continue such a string after a dot or
    line break, and add at least ``min_novelty`` compressed bytes each).  Null and empty texts have none.
    """
    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(context, min_novelty)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            yield pa.array([scanner.spans(t.as_py()) for t in batch], kind)

    return spans


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every secret replaced; overlapping secrets share one mark."""
    # ``at`` is the end of what has been copied so far.
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.when(fresh, F.concat(done["out"], gap, F.lit(mark))).otherwise(done["out"]).alias("out"),
                        F.greatest(done["at"], span["end"]).alias("at"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))))
