"""Plain single-process versions of what the operators compute."""

import hashlib
import re
from collections import Counter, defaultdict

SPACE = " \t\n\x0b\x0c\r"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def components(docs, n, percent):
    sets = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        k = min(n, len(words))
        sets[i] = {tuple(words[j : j + k]) for j in range(len(words) - k + 1)} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and (
                100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
            ):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def kept_lines(docs, min_chars=20, min_docs=3):
    key = lambda line: lower(line.strip(SPACE))
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        keep = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs
                or i == max(holders[key(x)])]
        out[i] = (len(lines), len(lines) - len(keep), "\n".join(keep))
    return out


def base_numbers(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often, hit = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            hit |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(hit))


def contamination(docs, items, window=13):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    owners = defaultdict(set)
    for item, text in items:
        words = split(text)
        n = min(window, len(words))
        for i in range(len(words) - n + 1) if words else ():
            owners[tuple(words[i : i + n])].add(str(item))
    sizes = {len(w) for w in owners}
    out = {}
    for i, text in docs:
        words, hit, met = split(text), set(), set()
        for n in sizes:
            for j in range(len(words) - n + 1):
                if who := owners.get(tuple(words[j : j + n])):
                    hit |= set(range(j, j + n))
                    met |= who
        digest = hashlib.sha256(",".join(sorted(met)).encode()).hexdigest()
        out[i] = (len(words), len(hit), len(met), digest,
                  bool(hit) and 20 * len(hit) >= len(words))
    return out


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        x = int(d) * (1 + i % 2)
        total += x - 9 * (x > 9)
    return total % 10 == 0


def personal_data(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+",
                 lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return {k: [(m.start(), m.end()) for m in re.finditer(p, text or "") if ok(m[0])]
            for k, (p, ok) in kinds.items()}
