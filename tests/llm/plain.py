"""What the corpus reports must return, worked out plainly in Python for small tables."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def exact_copies(docs):
    groups = defaultdict(list)
    for i, t in docs:
        groups[t or ""].append(i)
    return {i: (max(g), len(g), i == max(g), sha(t)) for t, g in groups.items() for i in g}


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (2 if i % 2 else 1)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def personal_data(text: str):
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m)
    found = {
        "email": [m for m in EMAIL.finditer(text)],
        "ip": [m for m in IP.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))],
        "card": [m for m in CARD.finditer(text) if 13 <= len(digits(m.group())) <= 19 and _luhn(digits(m.group()))],
        "phone": [m for m in PHONE.finditer(text) if 9 <= len(digits(m.group())) <= 15],
    }
    spans = [f"{k}:{m.start()}:{m.end()}" for k, ms in found.items() for m in ms]
    return (*map(len, found.values()), sha(",".join(spans))), spans


def repeated_words(docs, width=50):
    """id -> words, removed words, digest of what stays."""
    first, words = {}, {i: WORD.findall(t or "") for i, t in docs}
    for i in sorted(words):
        for k in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][k:k + width]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - width + 1):
            if first[tuple(w[k:k + width])] < i:
                gone.update(range(k, k + width))
        out[i] = (len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def repeated_bytes(docs, width=50):
    """id -> bytes, removed bytes, runs of them, digest of what stays."""
    first, texts = {}, {i: (t or "").encode() for i, t in docs}
    for i in sorted(texts):
        for k in range(len(texts[i]) - width + 1):
            first.setdefault(texts[i][k:k + width], i)
    out = {}
    for i, b in texts.items():
        gone = bytearray(len(b))
        for k in range(len(b) - width + 1):
            if first[b[k:k + width]] < i:
                gone[k:k + width] = b"\1" * width
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[i] = (len(b), sum(gone), runs, sha(bytes(x for x, g in zip(b, gone) if not g)))
    return out


def shingles(text: str) -> frozenset:
    w = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()


def near_copies(docs):
    """id -> size of its shingle set, smallest id of its component."""
    sets = {i: shingles(t) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    shared = defaultdict(int)
    for ids in holders.values():
        for a in range(len(ids)):
            for b in range(a + 1, len(ids)):
                shared[ids[a], ids[b]] += 1
    for (a, b), n in shared.items():
        if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def tokens(docs):
    import tiktoken
    import base64

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    enc = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    out = {}
    for i, t in docs:
        ids = enc.encode_ordinary(t or "")
        out[i] = (len(ids), sha(" ".join(map(str, ids))), sha(t or ""))
    return out
