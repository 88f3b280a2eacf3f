"""Secrets in text: known forms, and strings that only a random generator would write.

Three known forms are always reported.  Other unbroken strings go through a
battery of randomness tests in the smallest encoding that has their
characters: uniform use of the alphabet (chi-squared), runs above and below
its middle, and correlation between neighbours.  Written language has favourite
letters and seldom changes between letters, digits and cases; the longer a
string, the surer that shows.  So each string that passes is compared with how
language uses the same alphabet, and a step-up procedure per encoding and
length band keeps the share of false reports low.
"""

from __future__ import annotations

import math
import re
import string as ascii_sets
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airloom.llm.common import add_columns, by_size, start
from airloom.sources.documents import read_table

# Assignments to a credential's name (the value needs 6 characters), access key ids, and long hexadecimal strings.
FORMS = {
    "assign": re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
LEAST = {"assign": 6, "access": 20, "hex": 24}

UNBROKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
# Alphabets by size, smallest first.
ENCODINGS = {
    "decimal": "0123456789",
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "upper base36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
_PLACES = {name: {c: i for i, c in enumerate(alphabet)} for name, alphabet in ENCODINGS.items()}
# Below this a test of the battery finds order in a string.
_ORDERED = 1e-3
# Length bands that are judged apart, and the share of false reports allowed.
BANDS = (20, 24, 32, 48, 96)
FALSE_SHARE = 0.01
_MOST_BITS = 60
_NORMAL = NormalDist()

# Kinds of characters in unbroken strings; all others end a string.
_KINDS = (ascii_sets.ascii_lowercase, ascii_sets.ascii_uppercase, ascii_sets.digits, "+/_-")
_END = len(_KINDS)
_KIND = np.full(256, _END, np.uint8)
for _kind, _characters in enumerate(_KINDS):
    _KIND[list(_characters.encode())] = _kind
# Counts of habits: each byte, then each three kinds in a row.
_COUNTS = 256 + (_END + 1) ** 3
# Weight of what follows one kind in the estimate of what follows two.
_BACK_OFF = 10
# Ordinary words, names and numbers, for what a small collection can't show.
_ORDINARY = """
The committee will publish its next report in March 2019, after all 27 members have examined the questions
of the previous year. Many people who live by the river just know how quickly the water rises in winter.
Die Gemeinde hat im Jahr 1998 zwei neue Schulen gebaut, obwohl das Geld knapp war und viele Familien wegzogen.
Le projet de loi prévoit 350 postes pour les services publics, mais la question du budget reste ouverte.
El equipo trabaja desde 2006 en una nueva zona de la ciudad, donde viven más de 14500 personas.
On page 63 the author explains why 1 in 8 boxes weighed 70 kg; see also pages 104 to 259 and the 3rd volume.
getUserName setMaxValue JavaScript YouTube McDonald iPhone toString parseHttpRequest utf8 mp3 H2O A4 B12 COVID19
MAX_VALUE HTTP_STATUS README LICENSE NASA USA UNESCO EXTRA_LARGE_BOX user_id src/main/java usr/lib/python3 x86
well-known up-to-date 2021-07-15 1987-10-30 24/7 and/or e-mail jean-pierre index_of_words v2 10km 5th 1990s
"""


def habits(texts: Iterable[str | None]) -> np.ndarray:
    """How often ``texts`` have each byte and each three kinds in a row, without the strings that are judged."""
    rest = " ".join(["", *(UNBROKEN.sub(" ", t) for t in texts if t), ""]).encode()
    out = np.zeros(_COUNTS, np.int64)
    for at in range(0, len(rest), 1 << 20):
        part = np.frombuffer(rest[at : at + (1 << 20) + 2], np.uint8)
        kind = _KIND[part]
        out[:256] += np.bincount(part[: 1 << 20], minlength=256)
        out[256:] += np.bincount((kind[:-2] * (_END + 1) + kind[1:-1]) * (_END + 1) + kind[2:], minlength=_COUNTS - 256)
    return out


def surprise(counts: np.ndarray) -> dict[str, np.ndarray]:
    """For each encoding, how many bits less likely than in a random string a character is in language with these ``habits``.

    By the kinds of the two characters before it and its place in the alphabet.
    """
    often = counts[:256] + 0.5
    changes = counts[256:].reshape([_END + 1] * 3)[..., :_END].astype(float)
    changes[:, _END] = changes[:, _END].sum(axis=0)  # what came before the last string doesn't matter
    after_one = changes.sum(axis=0) + 0.5
    after_two = changes + _BACK_OFF * after_one / after_one.sum(axis=1, keepdims=True)
    after_two /= after_two.sum(axis=2, keepdims=True)
    of_kind = np.array([often[list(k.encode())].sum() for k in _KINDS])
    out = {}
    for name, alphabet in ENCODINGS.items():
        codes = list(alphabet.encode())
        chance = after_two[..., _KIND[codes]] * often[codes] / of_kind[_KIND[codes]]
        out[name] = -np.log2(len(codes) * chance / chance.sum(axis=2, keepdims=True))
    return out


ORDINARY = surprise(habits([_ORDINARY]))


def encoding(string: str) -> str | None:
    """The smallest alphabet that has all characters of ``string``."""
    letters = set(string)
    return next((name for name, places in _PLACES.items() if letters <= places.keys()), None)


def language_bits(string: str, known: tuple[dict[str, np.ndarray], ...] = (ORDINARY,)) -> int:
    """How many bits likelier ``string`` is from a random generator than from written language, rounded down.

    Language writes a string of b bits or more with a probability of at most
    2**-b.  Of several ``known`` ways to write (see ``surprise``), the one
    that explains the string best counts.  0 for strings of no encoding, for
    those in which a test of the battery finds order, and for decimal numbers:
    the digits of ordinary long numbers are as evenly used as random ones.
    """
    name = encoding(string)
    if name in (None, "decimal"):
        return 0
    places, n = _PLACES[name], len(string)
    k, values = len(places), [places[c] for c in string]
    high = [v >= k / 2 for v in values]
    above = sum(high)
    if above in (0, n):
        return 0
    kinds = np.concatenate([[_END, _END], _KIND[list(string.encode())]])
    bits = min(float(table[name][kinds[:-2], kinds[1:-1], values].sum()) for table in known)
    if bits < 1:
        return 0
    runs = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
    usual = 1 + 2 * above * (n - above) / n
    spread = (usual - 1) * (usual - 2) / (n - 1)
    mean = sum(values) / n
    around = [v - mean for v in values]
    serial = sum(a * b for a, b in zip(around, around[1:], strict=False)) / sum(a * a for a in around)
    chi = k / n * sum(c * c for c in Counter(string).values()) - n
    for z in ((runs - usual) / math.sqrt(max(spread, 1e-9)), (serial + 1 / n) * math.sqrt(n), (chi - (k - 1)) / math.sqrt(2 * (k - 1))):
        if 2 * _NORMAL.cdf(-abs(z)) < _ORDERED:
            return 0
    return min(_MOST_BITS, int(bits))


def band(length: int) -> int:
    return max(b for b in BANDS if b <= length)


def _tallied(docs: DataFrame, text: str, columns: str, tally: Callable[[list[str | None]], Counter]) -> DataFrame:
    """Sums over all texts of the counts ``tally`` returns for some of them; ``columns`` (DDL) are those of its keys."""
    schema = StructType.fromDDL(f"{columns}, n long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in (part for whole in batches for part in by_size(whole, text)):
            seen.update(tally(batch.column(text).to_pylist()))
        rows = [dict(zip(schema.names, (*key, n), strict=True)) for key, n in seen.items()]
        yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    return docs.select(text).mapInArrow(count, schema).groupBy(*schema.names[:-1]).agg(F.sum("n").alias("n"))


def written(docs: DataFrame, text: str = "text") -> tuple[dict[str, np.ndarray], ...]:
    """The ways to write that strings are compared with: ordinary language and that of all texts in ``docs``."""
    counts = np.zeros(_COUNTS, np.int64)
    for r in _tallied(docs, text, "place long", lambda texts: Counter({(i,): n for i, n in enumerate(habits(texts).tolist()) if n})).collect():
        counts[r["place"]] = r["n"]
    return ORDINARY, surprise(counts)


def cut_offs(docs: DataFrame, known: tuple[dict[str, np.ndarray], ...], text: str = "text") -> dict[tuple[str, int], int]:
    """Bits needed in each encoding and length band so that at most FALSE_SHARE of the reported strings are language (step-up procedure).

    Counts strings of all texts by encoding, band and bits, a few thousand numbers at most.
    """

    def tally(texts: list[str | None]) -> Counter:
        strings = (m[0] for t in texts for m in UNBROKEN.finditer(t or ""))
        return Counter((name, band(len(s)), language_bits(s, known)) for s in strings if (name := encoding(s)))

    found: dict[tuple[str, int], Counter] = {}
    for r in _tallied(docs, text, "encoding string, band long, bits long", tally).collect():
        found.setdefault((r["encoding"], r["band"]), Counter())[r["bits"]] = r["n"]
    out = {}
    for group, by_bits in found.items():
        total, passed = sum(by_bits.values()), 0
        for bits in range(_MOST_BITS, 0, -1):
            passed += by_bits[bits]
            if passed and total * 2.0**-bits <= FALSE_SHARE * passed:
                out[group] = bits
    return out


def spans(text: str, needed: dict[tuple[str, int], int], known: tuple[dict[str, np.ndarray], ...]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets by start, then kind; positions count characters.

    Kind ``random`` is for strings that pass the battery and touch no known form.
    """
    out = []
    for kind, form in FORMS.items():
        group = 2 if kind == "assign" else 0
        out += [(kind, *m.span()) for m in form.finditer(text) if m.end(group) - m.start(group) >= LEAST[kind]]
    forms = list(out)
    for m in UNBROKEN.finditer(text):
        least = needed.get((encoding(m[0]), band(len(m[0]))))
        if least and language_bits(m[0], known) >= least and not any(a < m.end() and m.start() < b for _, a, b in forms):
            out.append(("random", *m.span()))
    order = [*FORMS, "random"]
    return sorted(out, key=lambda s: (s[1], order.index(s[0])))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, an array of (kind, start, end); empty for NULL and empty texts.

    A column of that name is replaced.  ``docs`` is read three times: to learn
    how this collection writes, then how random strings must be in it, and to
    report them.
    """
    known = written(docs, text)
    needed = cut_offs(docs, known, text)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def values(texts: list[str | None]) -> list[pa.Array]:
        names = ("kind", "start", "end")
        return [pa.array([[dict(zip(names, s, strict=True)) for s in spans(t or "", needed, known)] for t in texts], kind)]

    return add_columns(docs, text, "secrets array<struct<kind: string, start: int, end: int>>", values)


def redacted(text: str = "text", mark: str = "[secret]") -> Column:
    """The text with each secret replaced by ``mark``; overlapping secrets are replaced as one."""
    whole = F.col(text)

    def step(done: Column, secret: Column) -> Column:
        before = F.concat(done["out"], F.substring(whole, done["at"] + 1, secret["start"] - done["at"]), F.lit(mark))
        return F.struct(
            F.greatest(done["at"], secret["end"]).alias("at"),
            F.when(secret["start"] >= done["at"], before).otherwise(done["out"]).alias("out"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring(whole, done["at"] + 1, F.length(whole)))
    return F.when(F.size("secrets") > 0, F.aggregate("secrets", begin, step, rest)).otherwise(whole)


def _listed(secrets: Column) -> Column:
    return F.concat_ws(",", F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of the known forms, and all spans."""
    found = find_secrets(read_table(start(spark), sf_dir, "documents").select("doc_id", "text"))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(of, FORMS),
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
