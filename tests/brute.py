"""Plain-Python versions of the jobs, written straight from their definitions.

They are slow and single-threaded on purpose: the tests compare the Spark jobs
with them on small inputs.
"""

from __future__ import annotations

import math
import re
import xml.parsers.expat
from collections import Counter, defaultdict
from datetime import datetime, timezone

DECL = re.compile(r"^<\?xml[^>]*\?>")
WORD = re.compile(r"[A-Za-z]+")
LINK = re.compile(r"\[\[([^\n\r\u0085\u2028\u2029]+?)([|#]|\]\])")
ID = re.compile(r"^[+-]?[0-9]+$")
# ASCII white space, as Java regular expressions define \s.
SPACE = " \t\n\r\f\v"


def parse_line(line):
    """None for a malformed line, else dict(title, text, all_text, ts)."""
    s = DECL.sub("", line.strip(SPACE), count=1).strip(SPACE)
    if not s.strip():
        return None
    p = xml.parsers.expat.ParserCreate()
    stack, title, text, allt, ts = [], [], [], [], []
    seen_title = [False]
    root_seen, stray, redirects = [], [], []

    def start(name, attrs):
        if len(stack) == 1 and name == "redirect":
            redirects.append(attrs.get("title", ""))
        root_seen.append(name)
        stack.append(name)

    def comment(_):
        if not root_seen:
            stray.append("comment")

    def instruction(*_):
        if not stack:
            stray.append("instruction")

    def end(name):
        if len(stack) == 2 and stack[1] == "title":
            seen_title[0] = True
        stack.pop()

    def chars(d):
        if not stack:
            return
        allt.append(d)
        if len(stack) >= 2 and stack[1] == "title" and not seen_title[0]:
            title.append(d)
        if len(stack) >= 3 and stack[1] == "revision" and stack[2] == "text":
            text.append(d)
        if len(stack) == 3 and stack[1] == "revision" and stack[2] == "timestamp":
            ts.append(d)

    p.StartElementHandler, p.EndElementHandler, p.CharacterDataHandler = start, end, chars
    p.CommentHandler, p.ProcessingInstructionHandler = comment, instruction
    try:
        p.Parse(s, True)
    except xml.parsers.expat.ExpatError:
        return None
    if stray:
        return None
    stamps = []
    for t in ts:
        try:
            stamps.append(datetime.strptime(t.strip(), "%Y-%m-%dT%H:%M:%SZ"))
        except ValueError:
            pass
    return {
        "title": "".join(title),
        "text": "".join(text),
        "all_text": "".join(allt),
        "ts": max(stamps) if stamps else None,
        "redirect": (redirects[0] if redirects else "") or None,
    }


def records(lines):
    return [r for r in (parse_line(x) for x in lines) if r is not None]


def capitalize(t):
    up = t[:1].upper()
    return up + t[1:] if len(up) == 1 else t


def links(recs):
    out = []
    for r in recs:
        for m in LINK.finditer(r["all_text"]):
            t = re.sub(r"[\[\]]", "", m.group(0))
            t = re.match(r"^[^|#]*", t).group(0)
            t = capitalize(t)
            if t:
                out.append((r["title"], t))
    return out


def edges(recs):
    titles = {r["title"] for r in recs}
    return [(s, d) for s, d in links(recs) if d in titles]


def pagerank(recs, tol=0.001, rounds=None, seeds=None):
    n = len(recs)
    titles = sorted({r["title"] for r in recs})
    es = edges(recs)
    out = Counter(s for s, _ in es)
    r = {t: 1.0 / n for t in titles}
    trace = []
    it = 0
    while True:
        d = sum(r[t] for t in titles if out[t] == 0)
        s = defaultdict(float)
        for a, b in es:
            s[b] += r[a] / out[a]
        restart = {t: 1 / n if seeds is None else (t in seeds) / len(seeds) for t in titles}
        new = {t: 0.15 * restart[t] + 0.85 * d / n + 0.85 * s[t] for t in titles}
        l1 = sum(abs(new[t] - r[t]) for t in titles)
        trace.append((it, 0.85 * d / n, l1))
        r = new
        it += 1
        if rounds is not None and it >= rounds:
            return r, trace
        if l1 <= tol:
            return r, trace


def tokens(text):
    return WORD.findall(text)


def search(recs, queries, k=10):
    """{query_id: [(rank, title, score)]} plus the match rows needed for snippets."""
    n = len(recs)
    df = Counter()
    tf = []
    for r in recs:
        c = Counter(tokens(r["text"]))
        tf.append(c)
        df.update(c.keys())
    ranks, _ = pagerank(recs)
    result = {}
    for qid, q in queries.items():
        if q is None:
            result[qid] = []
            continue
        scores = defaultdict(float)
        cands = set()
        for t in q.split(" "):
            if not t or df.get(t, 0) == 0:
                continue
            w = math.log10(n // df[t])
            for r, c in zip(recs, tf):
                if c.get(t):
                    scores[r["title"]] += c[t] * w
                    cands.add(r["title"])
        scored = sorted(((-(scores[t] * ranks[t]), t) for t in cands))
        result[qid] = [(i + 1, t, -s) for i, (s, t) in enumerate(scored[:k])]
    return result


def search_all(recs, queries, k=10):
    """Like :func:`search`, among the titles that hold every non-empty term."""
    held = defaultdict(set)
    for r in recs:
        held[r["title"]].update(tokens(r["text"]))
    out = {}
    for qid, hits in search(recs, queries, k=10**9).items():
        asked = {t for t in (queries[qid] or "").split(" ") if t}
        both = [h for h in hits if asked and asked <= held[h[1]]]
        out[qid] = [(i + 1, t, s) for i, (_, t, s) in enumerate(both[:k])]
    return out


def phrases(recs, query, ranks, k=10):
    """[(rank, title, n_matches, score)] of one query string taken as a phrase."""
    words = [t for t in query.split(" ") if t]
    found = Counter()
    df = 0
    for r in recs:
        toks = tokens(r["text"])
        n = sum(toks[i:i + len(words)] == words for i in range(len(toks))) if words else 0
        df += n > 0
        if n:
            found[r["title"]] += n
    w = math.log10(len(recs) // df) if df else 0
    best = sorted((-(ranks[t] * n * w), t, n) for t, n in found.items())[:k]
    return [(i + 1, t, n, -s) for i, (s, t, n) in enumerate(best)]


def edits(a, b):
    """Levenshtein distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def snippet_walk(recs, query, title, n, df, limit=3):
    """Kept ordinals [(pos, text, term_idx)] for one hit, following the walk order."""
    pairs = []
    for ti, t in enumerate(query.split(" ")):
        if not t or df.get(t, 0) == 0:
            continue
        w_idf = math.log10(n // df[t])
        for r in recs:
            if r["title"] != title:
                continue
            toks = tokens(r["text"])
            pos = [i for i, x in enumerate(toks) if x == t]
            if pos:
                pairs.append((-(len(pos) * w_idf), ti, r["text"], pos))
    pairs.sort(key=lambda p: (p[0], p[1], p[2]))
    kept = []
    for _, ti, text, pos in pairs:
        for p in pos:
            if kept and kept[-1][0] == p:
                continue
            kept.append((p, text, ti))
            if len(kept) == limit:
                return kept
    return kept


def token_offset(text, k):
    spans = [m.start() for m in WORD.finditer(text)]
    return spans[k] if k < len(spans) else len(text)


def doc_lines(lines):
    """(doc_id, text) of valid hand-off lines."""
    out = []
    for line in lines:
        if "\t" not in line:
            continue
        raw, text = line.split("\t", 1)
        raw = raw.strip()
        if not ID.match(raw):
            continue
        v = int(raw)
        if not -(2**63) <= v < 2**63:
            continue
        out.append((v, text))
    return out


def postings(docs):
    """{(term, id): [ordinals]} pooled per id."""
    out = defaultdict(list)
    for doc_id, text in docs:
        for i, t in enumerate(tokens(text)):
            out[(t, doc_id)].append(i)
    return {k: sorted(v) for k, v in out.items()}


def utc(dt):
    return dt.replace(tzinfo=timezone.utc) if dt else None
