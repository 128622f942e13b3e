"""Personal data: patterns with checks, and a skip-chain model for what they miss.

Patterns find e-mail addresses, IPv4 addresses, payment cards and phone numbers.
A conditional random field over the document's suspicious tokens then labels the
rest: besides its neighbour in the text, each token is linked to the previous
token of the same form, however far back.  Every match of a pattern is a token too,
and so is each place that repeats it or a part of it: the name before the @, a number
in other groups or without its country code.  Loopy belief propagation passes these
influences on until the labels agree.

The model is fitted by pseudo-likelihood on a bounded sample of documents, with
the patterns' own matches and key assignments as labels.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret", "related")
#: Documents that the fit reads at most, chosen by a hash of their id among those with a digit.
FIT_DOCUMENTS = 2000
#: Least probability for a span that no pattern found.
SURE = 0.9
ROUNDS = 8

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, so the look-behind changes nothing but the time.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SECRET = re.compile(r"(?i)(?:token|key|secret|password|passwd)[\x20]?[=:][\x20]?[\"']?([A-Za-z0-9_+/-]{16,})")
#: Tokens of the model: free of white space and outer punctuation, with a digit, six characters or more.
TOKEN = re.compile(r"[^\s\"'.,;:()\[\]<>!?|&%*#$]\S*[^\s\"'.,;:()\[\]<>!?|&%*#$]")
DIGIT = re.compile(r"[0-9]")
DIGITS = re.compile(r"[0-9]+")
PLAIN = re.compile(r"[^0-9a-z]")
#: Letters and digits without a break; what may stand between two of them in one name or number.
RUN = re.compile(r"[^\W_]+")
JOINT = re.compile(r"[\x20()._/+-]{1,3}")
#: Fewest digits at the end of a number, and characters of an undivided name, that stand for the whole.
LEAST_DIGITS, LEAST_NAME = 6, 5
#: Digits of the longest card, with room for zeros in front.
MOST_DIGITS = 24
#: Word sequences are compared by a polynomial hash modulo a prime.
HASH_PRIME, HASH_BASE = (1 << 61) - 1, 1_000_003 << 30
#: Mailboxes of an office, not of a person.
OFFICES = frozenset(
    "abuse accounts admin billing careers contact customerservice editor enquiries feedback hello helpdesk hostmaster "
    "info inquiries jobs mailbox marketing media newsletter noreply donotreply office orders postmaster press privacy "
    "sales security service services support webmaster".split()
)

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """The leftmost addresses that don't overlap, in time linear in the text."""
    done = 0
    at = text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in LOCAL:
            begin -= 1
        match = DOMAIN.match(text, at + 1) if begin < at else None
        if match:
            done = match.end()
            yield begin, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Spans of personal data by kind, then start, and the look-alikes whose check failed."""
    found: list[Span] = [("email", b, e) for b, e in _emails(text)]
    refused: list[tuple[int, int]] = []

    def take(kind: str, match: re.Match, good: bool) -> None:
        if good:
            found.append((kind, *match.span()))
        else:
            refused.append(match.span())

    if DIGIT.search(text):
        for m in IP.finditer(text):
            take("ip", m, all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if len(digits) >= 12:
                take("card", m, 16 <= len(digits) <= 19 and _luhn(digits))
        for m in PHONE.finditer(text):
            take("phone", m, 8 <= len(DIGIT.findall(m[0])) <= 15)
    return found, refused


@dataclass
class Tokens:
    """Suspicious tokens: features, positions, known labels (nan: open) and links to an earlier token."""

    x: np.ndarray
    spans: list[tuple[int, int]]
    known: np.ndarray
    links: list[np.ndarray]


FEATURES = 9


def _form(token: str) -> str:
    return PLAIN.sub("", token.partition("@")[0].lower())


def _number(digits: str) -> str:
    """A number without the zeros that stand for a country or trunk code."""
    return digits.lstrip("0")


def _hashes(numbers: Iterable[int]) -> list[int]:
    """Hashes of the first 0, 1, 2 and more numbers; those of any stretch follow from two of them."""
    return list(accumulate(numbers, lambda h, number: (h * HASH_BASE + number) % HASH_PRIME, initial=0))


def repeats(text: str, found: list[Span]) -> Iterator[tuple[int, int, int]]:
    """Places that repeat a match or a part of it, also inside of matches, each with the match's index.

    Numbers return in any groups, whole or from some digit on; names in any case and with other
    joints.  An undivided name of few letters, or one of an office, is an ordinary word.
    """
    numbers: dict[str, int] = {}
    names: dict[tuple[str, ...], int] = {}
    for i, (kind, begin, end) in enumerate(found):
        whole = text[begin:end].lower()
        if kind in ("card", "phone"):
            digits = PLAIN.sub("", whole)
            numbers |= {digits[k:]: i for k in range(len(digits) - LEAST_DIGITS + 1) if digits[k] != "0"}
            continue
        name = whole.partition("@")[0]
        for part in {name, name.partition("+")[0]} if kind == "email" else {name}:
            words = tuple(RUN.findall(part))
            form = "".join(words)
            if form in OFFICES:
                continue
            if len(words) > 1:
                names[words] = i
            if len(form) >= LEAST_NAME and kind != "ip":
                names[form,] = i
    if not numbers and not names:
        return
    # names meet the text by the hash of their words, so a long name costs no more than a short one
    ids = {word: k for k, word in enumerate(sorted({word for words in names for word in words}), 1)}
    hashed: dict[tuple[int, int], tuple[int, bool]] = {}
    lengths: dict[str, set[int]] = {}
    for words, i in names.items():
        # "the.72" is a name, "the 72" is not
        apart = found[i][0] == "ip" or "".join(words).isalpha() and sum(map(len, words)) >= LEAST_NAME
        hashed[len(words), _hashes(ids[word] for word in words)[-1]] = i, apart
        lengths.setdefault(words[0], set()).add(len(words))
    runs = [(m[0].lower(), *m.span()) for m in RUN.finditer(text)]

    def joint(k: int) -> str | None:
        """What joins a run to the next one, if anything does."""
        between = text[runs[k][2] : runs[k + 1][1]] if k + 1 < len(runs) else ""
        return between if JOINT.fullmatch(between) else None

    longest = max(map(len, names), default=0)
    sums = _hashes(ids.get(word, 0) for word, _, _ in runs) if names else []
    powers = list(accumulate(range(longest), lambda power, _: power * HASH_BASE % HASH_PRIME, initial=1))
    joints = [joint(k) for k in range(len(runs))] if longest > 1 else []
    broken = list(accumulate((j is None for j in joints), initial=0))
    spaces = list(accumulate((j is not None and " " in j for j in joints), initial=0))

    done = 0
    for first, (word, begin, _) in enumerate(runs):
        best = (0, 0)
        if numbers and DIGITS.fullmatch(word):
            joined, last = word, first
            while len(joined) <= MOST_DIGITS:
                if _number(joined) in numbers:
                    best = runs[last][2], numbers[_number(joined)]
                if joint(last) is None or not DIGITS.fullmatch(runs[last + 1][0]):
                    break
                last += 1
                joined += runs[last][0]
            # the end of another number that is written in one piece
            if best[0] > done and first and DIGITS.fullmatch(runs[first - 1][0]) and joint(first - 1) in ("-", ".", "/"):
                best = (0, 0)
        for n in lengths.get(word, ()):
            last = first + n - 1
            if last >= len(runs):
                continue
            name = hashed.get((n, (sums[last + 1] - sums[first] * powers[n]) % HASH_PRIME))
            if name and (n == 1 or broken[first] == broken[last] and (name[1] or spaces[first] == spaces[last])):
                best = max(best, (runs[last][2], name[0]))
        end, i = best
        if end > done or end and found[i][1] <= begin < found[i][2]:
            done = max(done, end)
            opened = text[begin - 1 : begin] == "(" and ")" in text[begin:end]
            yield begin - opened, end, i


def suspicious_tokens(text: str, found: list[Span], refused: list[tuple[int, int]]) -> Tokens:
    """Describe the tokens that the model labels, and link neighbours and repeated forms."""
    again = list(repeats(text, found))
    places = {m.span() for m in TOKEN.finditer(text) if len(m[0]) >= 6 and DIGIT.search(m[0])}
    named = [(b, e) for b, e, _ in again]
    spans = sorted(places.union(named, ((b, e) for _, b, e in found)), key=lambda s: (s[0], -s[1]))
    rows, forms = [], []
    for begin, end in spans:
        token = text[begin:end]
        digits = len(DIGIT.findall(token))
        form = _form(token)
        before = text[max(0, begin - 12) : begin]
        rows.append((
            1, "@" in token, digits / len(token), digits >= 7, len(form) >= 20 and digits < len(form),
            "=" in before or ":" in before, bool(re.search("(?i)token|key|secret|passw", before)),
            token.count(".") == 3, min(len(token), 40) / 40,
        ))
        forms.append(form)
    known = np.full(len(rows), np.nan)
    if spans:
        begins, ends = np.array(spans).T
        # what is no card can still repeat a phone number
        for marks, label in ((refused, 0.0), (named, np.nan), ([(b, e) for _, b, e in found], 1.0)):
            if marks:
                starts, stops = np.array(sorted(marks)).T
                reach = np.concatenate([[-1], np.maximum.accumulate(stops)])
                known[reach[np.searchsorted(starts, ends)] > begins] = label
    at = {span: i for i, span in enumerate(spans)}
    pairs = {(at[found[i][1:]], at[b, e]) for b, e, i in again}
    last: dict[str, int] = {}
    numbers: dict[str, int] = {}
    longer: dict[str, int] = {}
    outer: list[int] = []
    for i, form in enumerate(forms):
        if form in last:
            pairs.add((last[form], i))
        last[form] = i
        if outer and spans[i][1] <= spans[outer[-1]][1]:
            continue
        outer.append(i)
        number = _number(form) if DIGITS.fullmatch(form) else ""
        if LEAST_DIGITS <= len(number) <= MOST_DIGITS:
            # the same number with and without its first digits
            ends_alike = [number[k:] for k in range(1, len(number) - LEAST_DIGITS + 1)]
            pairs.update((j, i) for j in (longer.get(number), *map(numbers.get, ends_alike)) if j is not None)
            numbers[number] = i
            longer.update(dict.fromkeys(ends_alike, i))
    repeated = sorted({(min(p), max(p)) for p in pairs if p[0] != p[1]})
    near = [(a, b) for a, b in zip(outer, outer[1:]) if 0 <= spans[b][0] - spans[a][1] <= 3]
    links = [np.array(pairs, np.int64).reshape(-1, 2) for pairs in (near, repeated)]
    return Tokens(np.array(rows, float).reshape(-1, FEATURES), spans, known, links)


@dataclass
class SkipChain:
    """Weights of a token's features, and of agreeing with a neighbour and with its earlier form."""

    weights: np.ndarray
    agree: np.ndarray

    def probabilities(self, tokens: Tokens) -> np.ndarray:
        """Loopy belief propagation over both kinds of links; known labels hold fast."""
        own = tokens.x @ self.weights / 2
        own = np.where(np.isnan(tokens.known), own, np.where(tokens.known == 1, 8.0, -8.0))
        pairs = np.concatenate(tokens.links)
        pull = np.tanh(np.repeat(self.agree, [len(k) for k in tokens.links]) / 2)
        pull = np.concatenate([pull, pull])
        source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
        back = np.concatenate([np.arange(len(pairs), 2 * len(pairs)), np.arange(len(pairs))])
        said = np.zeros(len(source))
        for _ in range(ROUNDS):
            heard = own + np.bincount(target, said, len(own))
            new = np.arctanh(np.clip(pull * np.tanh(heard[source] - said[back]), -0.999999, 0.999999))
            said = 0.5 * said + 0.5 * new
        return 1 / (1 + np.exp(-2 * (own + np.bincount(target, said, len(own)))))


#: Used where a sample shows no personal data, or nothing else.
DEFAULT = SkipChain(np.array([-4.0, 5, 0, 0, 1, 1, 4, 0, 0]), np.array([0.2, 8.0]))


def fit_skip_chain(docs: DataFrame, documents: int = FIT_DOCUMENTS) -> SkipChain:
    """Fit on up to ``documents`` documents; labels come from patterns and key assignments."""
    sample = (
        docs.select("doc_id", "text").where(F.col("text").rlike("[0-9]"))
        .select("doc_id", F.xxhash64("doc_id").alias("h")).orderBy("h", "doc_id").limit(documents)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"].to_pylist():
                found, refused = pattern_spans(text)
                found += [("secret", *m.span(1)) for m in SECRET.finditer(text)]
                tokens = suspicious_tokens(text, found, refused)
                label = np.nan_to_num(tokens.known)
                # an open token that repeats personal data is no example of other text
                one, other = tokens.links[1].T
                doubtful = np.bincount(one, label[other], len(label)) + np.bincount(other, label[one], len(label)) > 0
                doubtful &= np.isnan(tokens.known)
                vote = np.where(doubtful, 0, 2 * label - 1)
                sides = [
                    np.bincount(a, vote[b], len(label)) + np.bincount(b, vote[a], len(label)) for a, b in (k.T for k in tokens.links)
                ]
                rows = np.column_stack([tokens.x, *sides, label])[~doubtful]
                yield pa.RecordBatch.from_pydict({"row": pa.array(list(rows), pa.list_(pa.float64()))})

    chosen = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id")), "doc_id").select("text")
    rows = np.array(sorted(r.row for r in chosen.where("text is not null").mapInArrow(run, "row array<double>").collect()))
    if len(rows) == 0 or len(np.unique(rows[:, -1])) < 2:
        return DEFAULT
    x, y = rows[:, :-1], rows[:, -1]
    w, speed = np.zeros(x.shape[1]), np.full(x.shape[1], 1e-8)
    for _ in range(400):
        slope = x.T @ (y - 1 / (1 + np.exp(-x @ w))) / len(y) - 1e-3 * w
        speed += slope**2
        w += 0.3 * slope / np.sqrt(speed)
    return SkipChain(w[:FEATURES], np.maximum(w[FEATURES:], 0))


def private_spans(text: str | None, model: SkipChain) -> tuple[list[Span], list[Span]]:
    """Spans that patterns find in a text, and those that the model adds; offsets are code points."""
    secrets = [("secret", *m.span(1)) for m in SECRET.finditer(text or "")]
    if not text or not (secrets or "@" in text or DIGIT.search(text)):
        return [], []
    base, refused = pattern_spans(text)
    tokens = suspicious_tokens(text, base + secrets, refused)
    if not tokens.spans or np.nansum(tokens.known) == 0 and not (tokens.x @ model.weights > 0).any():
        return base, secrets
    sure = np.isnan(tokens.known) & (model.probabilities(tokens) >= SURE)
    related: list[Span] = []
    for begin, end in sorted((tokens.spans[i] for i in np.flatnonzero(sure)), key=lambda s: (s[0], -s[1])):
        if not related or end > related[-1][2]:
            related.append(("related", begin, end))
    return base, secrets + related


def find_private(docs: DataFrame, model: SkipChain) -> DataFrame:
    """Find personal data in the whole ``text`` of every row.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` (of the
    patterns' spans as ``kind:start:end``, joined by commas) and ``spans`` (all spans, likewise).
    Null and empty texts have none.  Repeated rows each come back; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                base, more = private_spans(text.as_py(), model)
                line = ",".join(f"{k}:{b}:{e}" for k, b, e in base)
                every = sorted(base + more, key=lambda s: (KINDS.index(s[0]), s[1]))
                rows.append((*(sum(s[0] == k for s in base) for k in KINDS[:4]),
                             hashlib.sha256(line.encode()).hexdigest(), ",".join(f"{k}:{b}:{e}" for k, b, e in every)))
            columns = list(zip(*rows)) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:4]), *(pa.array(c, pa.string()) for c in columns[4:])],
                ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    )


def redact(text: str | None, model: SkipChain) -> str | None:
    """Replace each span with its kind in angle brackets; of overlapping spans the first one counts."""
    base, more = private_spans(text, model)
    if not base and not more:
        return text
    out, done = [], 0
    for kind, begin, end in sorted(base + more, key=lambda s: (s[1], -s[2])):
        if end <= done:
            continue
        if begin >= done:
            out += [text[done:begin], f"<{kind}>"]
        done = end
    return "".join(out) + text[done:]


def redact_documents(docs: DataFrame, model: SkipChain) -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced; null texts stay null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([redact(t.as_py(), model) for t in batch["text"]], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(run, docs.schema)
