"""Document fingerprints from prefix polynomial hashes.

The prefix hashes of a text give the hash of any span in constant time, so any
two spans can be compared, and the longest common extension of two places is
found by binary search. A fingerprint keeps the hashes of a text's beginnings
and ends of some fixed lengths, which tell how much two texts share from either
side. It also keeps the smallest hashes among all short spans of the text. Equal
passages choose equal spans wherever they lie, so the spans that two
fingerprints share tell how much is equal between scattered edits.
"""

from __future__ import annotations

import base64
from bisect import bisect_left

import numpy as np

# Two primes below 2^31: together they leave a chance of about 2^-62 that two given spans collide.
MODULI = (2**31 - 1, 2**31 - 19)
BASES = (911_382_323, 972_663_749)
# Four lengths for each doubling, from 1 code point to 2^40.
MARKS = np.array(sorted({int(2 ** (i / 4)) for i in range(161)}))

# Code points in a short span, and how many spans a fingerprint keeps; their share is off by about 0.04 at most in two of three cases.
SPAN = 16
KEPT_SPANS = 128


class _Powers:
    """Powers of a number under a prime modulus, as many as needed so far."""

    def __init__(self, base: int, modulus: int):
        self._base, self._modulus, self._known = base, np.uint64(modulus), np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self._known) < n:
            step = np.uint64(pow(self._base, len(self._known), int(self._modulus)))
            self._known = np.concatenate([self._known, self._known * step % self._modulus])
        return self._known[:n]


_POWERS = [_Powers(b, m) for b, m in zip(BASES, MODULI)]
_INVERSES = [_Powers(pow(b, -1, m), m) for b, m in zip(BASES, MODULI)]


class PrefixHashes:
    """Prefix hashes of a text's code points."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.length = len(codes)
        self._sums = []
        for powers, modulus in zip(_POWERS, MODULI):
            terms = codes * powers.upto(self.length) % np.uint64(modulus)
            self._sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % np.uint64(modulus)]))

    def spans(self, starts, ends) -> np.ndarray:
        """Hashes of the spans from ``starts`` to before ``ends``; equal spans have equal hashes wherever they lie."""
        starts, ends = np.asarray(starts, np.int64), np.asarray(ends, np.int64)
        found = []
        for sums, inverses, modulus in zip(self._sums, _INVERSES, MODULI):
            m = np.uint64(modulus)
            found.append((sums[ends] + m - sums[starts]) % m * inverses.upto(self.length + 1)[starts] % m)
        return found[0] << np.uint64(31) | found[1]

    def common_extension(self, at: int, other: PrefixHashes, other_at: int) -> int:
        """Length of the longest span that begins both here at ``at`` and in the other text at ``other_at``."""
        most = min(self.length - at, other.length - other_at)
        differs = lambda n: int(self.spans(at, at + n) != other.spans(other_at, other_at + n))
        return bisect_left(range(1, most + 1), 1, key=differs)


def _chosen_spans(hashes: PrefixHashes) -> np.ndarray:
    """The smallest mixed hashes of all short spans, in order; the n-th occurrence of a span counts as a span of its own."""
    starts = np.arange(max(hashes.length - SPAN + 1, 0))
    found = np.sort(hashes.spans(starts, starts + SPAN))
    first = np.maximum.accumulate(np.where(np.diff(found, prepend=~found[:1]) != 0, starts, 0))
    mixed = (found + (starts - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(29)
    return np.sort(np.partition(mixed, KEPT_SPANS)[:KEPT_SPANS] if len(mixed) > KEPT_SPANS else mixed)


def fingerprint(text: str | None) -> str:
    """``length.hash.beginnings.ends.spans`` of a whole text; equal texts, and null and empty ones, have equal fingerprints."""
    hashes = PrefixHashes(text or "")
    n = hashes.length
    marks = MARKS[: np.searchsorted(MARKS, n, "right")]
    short = lambda spans: base64.b64encode((spans & np.uint64(0xFFFFFF)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()).decode()
    zero = np.zeros(len(marks), np.int64)
    # The upper 48 bits keep the order.
    spans = base64.b64encode(_chosen_spans(hashes).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()).decode()
    sides = f"{short(hashes.spans(zero, marks))}.{short(hashes.spans(n - marks, zero + n))}"
    return f"{n:x}.{int(hashes.spans(0, n)):016x}.{sides}.{spans}"


def _shared(marks: str, others: str) -> int:
    """Largest marked length up to which two texts agree, by binary search."""
    most = min(len(marks), len(others)) // 4
    agreed = bisect_left(range(most), 1, key=lambda i: int(marks[4 * i : 4 * i + 4] != others[4 * i : 4 * i + 4]))
    return int(MARKS[agreed - 1]) if agreed else 0


def _shared_spans(spans: str, others: str, n: int, m: int) -> float:
    """About how many short spans two texts of ``n`` and ``m`` code points share, as a share of the longer one's."""
    own, other = ({s[i : i + 8] for i in range(0, len(s), 8)} for s in (spans, others))
    if not own or not other:
        return 0.0
    # The smallest hashes of both texts together are a fair sample of all their spans.
    sample = sorted(own | other, key=base64.b64decode)[:KEPT_SPANS] if len(own | other) > KEPT_SPANS else own | other
    alike = len(own & other & set(sample)) / len(sample)
    sizes = n - SPAN + 1, m - SPAN + 1
    return alike * sum(sizes) / (1 + alike) / max(sizes)


def likeness(one: str, other: str) -> float:
    """Share of the longer text that both have in common, from 0 to 1; 1 only for equal texts.

    It is what they share from the two sides or, if that is more, by short
    spans from anywhere, of which an edit changes about ``SPAN``.
    """
    if one == other:
        return 1.0
    (n, _, starts, ends, spans), (m, _, other_starts, other_ends, other_spans) = one.split("."), other.split(".")
    shorter, longer = sorted((int(n, 16), int(m, 16)))
    by_sides = _shared(starts, other_starts) + _shared(ends, other_ends)
    by_spans = _shared_spans(spans, other_spans, shorter, longer) * longer
    return min(max(by_sides, by_spans), shorter, longer - 1) / longer
