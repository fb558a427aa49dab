"""Plain single-machine versions of the corpus operators, to compare results with."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import xxhash

SPACE = " \t\n\v\f\r"


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def ascii_lower(text):
    return text.encode().lower().decode()


def kept_lines(docs, min_chars=20, min_docs=3):
    """Per id: lines before, lines dropped, text kept."""
    def key(line):
        return ascii_lower(line.strip(SPACE))

    holders = defaultdict(set)
    for doc, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in docs.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if not (
            len(key(line)) >= min_chars and len(holders[key(line)]) >= min_docs and doc != max(holders[key(line)]))]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def kept_bytes(docs, length):
    """Per id: bytes before, bytes removed, runs removed, bytes kept."""
    data = {doc: (text or "").encode() for doc, text in docs.items()}
    seen = Counter(raw[i:i + length] for raw in data.values() for i in range(len(raw) - length + 1))
    out = {}
    for doc, raw in data.items():
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if seen[raw[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out[doc] = (len(raw), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(raw, gone) if not g))
    return out


FORMS = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                               re.IGNORECASE | re.ASCII), 2, 8),
         ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile(r"[0-9a-f]+"), 0, 32)]


def secrets(text):
    """Known spans as kind, start and end, by start and then kind."""
    found = [(match.start(), rank, kind, match.end()) for rank, (kind, pattern, group, least) in enumerate(FORMS)
             for match in pattern.finditer(text or "") if len(match[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def simhash(text, words=3):
    parts = ascii_lower(text or "").encode().split()
    shingles = [b" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints, distance):
    """Per id the smallest id reachable over pairs within the distance."""
    owner = {doc: doc for doc in prints}

    def top(doc):
        while owner[doc] != doc:
            doc = owner[doc]
        return doc

    docs = list(prints)
    for i, a in enumerate(docs):
        for b in docs[:i]:
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                low, high = sorted((top(a), top(b)))
                owner[high] = low
    return {doc: top(doc) for doc in docs}


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def contamination(docs, items, span=10):
    """Per id: words, words hit, sorted ids of items with an occurrence."""
    windows = defaultdict(set)
    for item, text in items:
        words = WORD.findall(ascii_lower(text or ""))
        size = min(span, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i:i + size])].add(str(item))
    sizes = {len(window) for window in windows}
    out = {}
    for doc, text in docs.items():
        words = WORD.findall(ascii_lower(text or ""))
        hit, found = set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if held := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= held
        out[doc] = (len(words), len(hit), sorted(found))
    return out


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked(docs, items, top=10):
    """Item, rank, document and score of the best documents of each item."""
    counts = [(doc, Counter(TERM.findall(ascii_lower(text or "")))) for doc, text in docs]
    n_docs, n_words = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    terms, out = defaultdict(set), []
    for item, text in items:
        terms[item] |= set(TERM.findall(ascii_lower(text or "")))
    for item, wanted in terms.items():
        found = []
        for doc, c in counts:
            size = 10 + 90 * sum(c.values()) * n_docs // max(1, n_words)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * size))
                        for t in wanted if c[t])
            if score > 0:
                found.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:top], 1)]
    return out


def trie(rows, rebuild=True):
    """Figures of every distinct opening of conversations given as (conversation, turn, role, text)."""
    held = defaultdict(list)
    for conv, turn, role, text in rows:
        held[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv: [turn[2:] for turn in sorted(found)] for conv, found in held.items()}
    nodes, below, done, length = defaultdict(list), defaultdict(list), {}, {}
    for conv, own in turns.items():
        taken = zlib.crc32(str(conv).encode()) % 4 if rebuild else 0
        path = turns.get(conv - conv % 20, [])[:taken] + own[taken:]
        length[conv] = len(path)
        for depth in range(len(path) + 1):
            nodes[tuple(path[:depth])].append(conv)
    for node in nodes:
        if node:
            below[node[:-1]].append(node)
    for node in sorted(nodes, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        ends = ",".join(str(conv) for conv in sorted(nodes[node]) if length[conv] == len(node))
        done[node] = (min(nodes[node]), len(node), min(nodes[node[:-1]]) if node else None, len(nodes[node]), len(below[node]),
                      sum(done[c][5] for c in below[node]) or 1, (len(nodes[node]) - 1) * words + sum(done[c][6] for c in below[node]), sha(ends))
    return list(done.values())
