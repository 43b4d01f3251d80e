"""Personal data in texts: rules for clear cases, a skip-chain model for the rest.

Rules find e-mail and network addresses, card and phone numbers written in full.
People mention the same number again in part or in another spelling, which no
rule matches.  A conditional random field labels the tokens that hold a digit or
an "@": neighbouring tokens share a potential, and so do distant tokens with the
same characters or the same digits.  What the rules found is fixed; messages
along both kinds of links carry it through the document until labels agree.

The potentials come from counts over the whole corpus: how often a token's shape
has each label, and how often linked tokens have each pair of labels.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.components import local_groups

KINDS = ("email", "ip", "card", "phone")
LABELS = ("", *KINDS)
SHAPES = 4096
SETTLED = 1e-3
SURE = 0.5
PRIOR_PAIRS = 5
MOST_DIGITS = {"card": 19, "phone": 15}

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Possessive, and from the start of a number only: the same matches as without, in linear time.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
TOKEN = re.compile(r"[^\s]*+")
WORTH = re.compile(r"[0-9@]")
EDGE = " \t\r\n.,;:!?()[]{}<>\"'*#$%&|/\\=+-_"

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield "email", start, done
        at = text.find("@", max(done, at + 1))


def rule_spans(text: str) -> list[Span]:
    """Data written in full, by kind, then place; a match that fails its check is left out."""
    spans = list(emails(text))
    if DIGIT.search(text):
        spans += [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


@dataclass
class Tokens:
    """The tokens of a text that may be personal data, and the links between them."""

    starts: list[int]
    ends: list[int]
    shapes: list[int]
    labels: list[int]  # by the rules
    chain: list[tuple[int, int]]
    skips: list[tuple[int, int]]


def tokens_of(text: str, spans: list[Span]) -> Tokens:
    out = Tokens([], [], [], [], [], [])
    found = WORTH.search(text)
    first_alike: dict[str, int] = {}
    last: dict[str, int] = {}
    order = sorted(spans, key=lambda s: s[1])
    reached, covering = 0, 0
    before = -2
    while found:
        start = found.start()
        while start > reached and not text[start - 1].isspace():
            start -= 1
        reached = TOKEN.match(text, start).end()
        core = text[start:reached]
        first = start + len(core) - len(core.lstrip(EDGE))
        core = core.strip(EDGE)
        if core:
            k = len(out.starts)
            while covering < len(order) and order[covering][2] <= first:
                covering += 1
            inside = covering < len(order) and order[covering][1] < first + len(core)
            out.starts.append(first)
            out.ends.append(first + len(core))
            out.labels.append(LABELS.index(order[covering][0]) if inside else 0)
            digits = "".join(DIGIT.findall(core))
            form = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]{5,}", "00000", core))
            out.shapes.append(zlib.crc32(re.sub(r"[0-9]", "0", form).encode("utf-8", "surrogatepass")) % SHAPES)
            if k and start - before <= 1:
                out.chain.append((k - 1, k))
            same = {"=" + core.lower()} | ({"#" + digits, "~" + digits[-7:]} if len(digits) >= 7 else set())
            if len(core) >= 3:
                out.skips += [(j, k) for j in sorted({seen[s] for s in same for seen in (first_alike, last) if s in seen})]
                last.update(dict.fromkeys(same, k))
                for s in same:
                    first_alike.setdefault(s, k)
            before = reached
        found = WORTH.search(text, max(reached, start + 1))
    return out


@dataclass
class Potentials:
    shape: np.ndarray  # log weight of each label for each shape
    chain: np.ndarray  # log weight of each pair of labels of neighbours
    skip: np.ndarray  # and of tokens alike

    @classmethod
    def from_counts(cls, counts: dict[tuple[str, int, int], int]) -> Potentials:
        tables = {"shape": np.full((SHAPES, len(LABELS)), 0.1), "chain": np.zeros((len(LABELS),) * 2), "skip": np.zeros((len(LABELS),) * 2)}
        for (table, a, b), n in counts.items():
            tables[table][a, b] += n
            if table != "shape":
                tables[table][b, a] += n
        shape = tables["shape"] / tables["shape"].sum(axis=1, keepdims=True)
        pairs = []
        for name in ("chain", "skip"):
            # A few pairs as if labels were independent, so that rare labels don't seem to attract each other.
            alone = tables[name].sum(axis=1) + 1
            chance = np.outer(alone, alone) / alone.sum() ** 2
            pairs.append(np.log((tables[name] / chance + PRIOR_PAIRS) / (tables[name].sum() + PRIOR_PAIRS)))
        return cls(np.log(shape), *pairs)


def propagate(tokens: Tokens, potentials: Potentials) -> np.ndarray:
    """Each token's label probabilities after loopy message passing; labels of the rules stay fixed.

    Messages move half of their way at first and ever less later, so they settle in every text.
    """
    own = potentials.shape[tokens.shapes]
    known = np.flatnonzero(tokens.labels)
    own[known] = -50.0
    own[known, np.array(tokens.labels)[known]] = 0.0
    links = np.array(tokens.chain + tokens.skips, np.int64).reshape(-1, 2)
    weights = np.exp(np.concatenate([np.repeat(potentials.chain[None], len(tokens.chain), 0), np.repeat(potentials.skip[None], len(tokens.skips), 0)]))
    source, target = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]])
    weights = np.concatenate([weights, weights.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(links))
    messages = np.zeros((len(source), len(LABELS)))
    step, moved = 0.5, np.inf
    while moved > SETTLED:
        belief = own.copy()
        np.add.at(belief, target, messages)
        out = belief[source] - messages[back]
        sent = np.log(np.einsum("ea,eab->eb", np.exp(out - out.max(axis=1, keepdims=True)), weights) + 1e-30)
        sent -= sent.max(axis=1, keepdims=True)
        moved = step * float(np.abs(sent - messages).max()) if len(sent) else 0.0
        messages += step * (sent - messages)
        step *= 0.98
    belief = own.copy()
    np.add.at(belief, target, messages)
    belief = np.exp(belief - belief.max(axis=1, keepdims=True))
    return belief / belief.sum(axis=1, keepdims=True)


def model_spans(text: str, spans: list[Span], potentials: Potentials) -> list[Span]:
    """Further data: tokens that the model labels and no rule found.

    Links must lead from such a token to one that a rule labelled the same.  Neighbouring parts of
    a number are one span, as long as together they are no longer than such numbers are.
    """
    if not spans:  # nothing for other tokens to agree with
        return []
    tokens = tokens_of(text, spans)
    if all(tokens.labels) or not tokens.skips:
        return []
    chance = propagate(tokens, potentials)
    out: list[Span] = []
    joined = {b for _, b in tokens.chain}
    links = np.array(tokens.chain + tokens.skips)
    group = local_groups(links[:, 0], links[:, 1], len(tokens.labels)).tolist()
    supported = {(g, y) for g, y in zip(group, tokens.labels, strict=True) if y}
    before = 0
    for k, label in enumerate(chance.argmax(axis=1).tolist()):
        new = label if (group[k], label) in supported and not tokens.labels[k] and chance[k, label] > SURE else 0
        digits = len(DIGIT.findall(text, out[-1][1], tokens.ends[k])) if new and new == before else 0
        if digits and digits <= MOST_DIGITS.get(LABELS[new], 0) and k in joined:
            out[-1] = (LABELS[new], out[-1][1], tokens.ends[k])
        elif new:
            out.append((LABELS[new], tokens.starts[k], tokens.ends[k]))
        before = new
    # A bracket that closes inside a span opens it.
    return [(kind, start - (text[start - 1 : start] == "(" and ")" in text[start:end]), end) for kind, start, end in out]


def fit_potentials(docs: DataFrame, text_column: str = "text") -> Potentials:
    """Potentials from all texts in which a rule finds something; the counts have a fixed number of entries."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, int, int]] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if spans := rule_spans(text):
                    tokens = tokens_of(text, spans)
                    counts.update(("shape", s, y) for s, y in zip(tokens.shapes, tokens.labels, strict=True))
                    for name, links in (("chain", tokens.chain), ("skip", tokens.skips)):
                        counts.update((name, tokens.labels[a], tokens.labels[b]) for a, b in links)
        keys = list(counts)
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.string()), *(pa.array([k[i] for k in keys], pa.int64()) for i in (1, 2)), pa.array([counts[k] for k in keys], pa.int64())], ["name", "a", "b", "n"])

    texts = docs.select(docs[text_column].alias("text")).where(F.col("text").rlike("[0-9@]"))
    counted = texts.mapInArrow(count, "name string, a bigint, b bigint, n bigint").groupBy("name", "a", "b").agg(F.sum("n").alias("n"))
    return Potentials.from_counts({(r["name"], r["a"], r["b"]): r["n"] for r in counted.collect()})


def find_personal_data(docs: DataFrame, potentials: Potentials, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, spans (kind, start, end, by_rule), by kind as in KINDS, then start.

    Places count characters; ends are exclusive.  A null text has no spans.  Repeated rows are
    answered each; other columns are not read.
    """
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(1).to_pylist():
                base = rule_spans(text or "")
                every = [(*s, True) for s in base] + [(*s, False) for s in model_spans(text or "", base, potentials)]
                every.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
                out.append([dict(zip(("kind", "start", "end", "by_rule"), s, strict=True)) for s in every])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, span_type)], ["id", "spans"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return rows.mapInArrow(find, f"id {rows.schema['id'].dataType.simpleString()}, spans array<struct<kind: string, start: bigint, end: bigint, by_rule: boolean>>")
