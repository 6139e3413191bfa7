"""Toxicity scores by weak supervision.

Many voters look at each text: lexicons of insults, patterns, and word beginnings
that labelled toxic texts have far more often than others. Each votes for toxic
or abstains. A generative model of their votes, with the truth as its hidden cause,
estimates how often each votes on toxic and on other texts, and which voters
depend on each other, so that several that see the same thing count once. People's
labels bear on the truth as well, and may be wrong. A linear classifier then learns from
the model's probabilities, and scores every text by the marks that it holds.

All learning rests on a sample of bounded size. Scoring reads each whole text once.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words that put people down, by theme.
LEXICONS = {
    "dull": "idiot idiots moron morons stupid dumb imbecile dimwit idiota imbécil estúpido crétin stupide dumm trottel dummkopf",
    "worthless": "trash garbage scum worthless loser losers basura escoria inútil ordure minable abschaum versager nichtsnutz",
    "ridiculous": "clown clowns pathetic laughable joker payaso patético bouffon pitoyable lächerlich erbärmlich",
    "disgusting": "disgusting repulsive vile filthy asqueroso repugnante dégoûtant répugnant ekelhaft widerlich",
}
#: Ways of writing that insults often come with.
PATTERNS = {
    "addressed": r"(?i)\byou(?:'re| are)? (?:an? |such an? |all )?(?:\w+ )?(?:idiot|moron|loser|clown|trash|scum|stupid|pathetic|worthless|disgusting)",
    "masked": r"\b[^\W\d_][*@#$%]{2,}[^\W\d_]+\b",
    "shouted": r"\b[A-Z]{4,} [A-Z]{4,}!",
}
#: Texts the model learns from, at most, of each kind: labelled toxic, labelled otherwise, not labelled.
TRAINING_ROWS = 3000
#: Word beginnings that are told apart, in letters; a shorter word counts as a whole.
LETTERS = range(3, 8)
#: How many words with one beginning make a mark; some beginnings tell little until they pile up.
TIMES = (1, 3)
#: Word beginnings that become marks, and those of them that vote, at most.
MARKS, VOTERS = 1000, 40
#: Word beginnings of toxic texts that are looked for in others, at most; the most frequent go first.
CANDIDATES = 20_000
#: How often people's labels are taken to be right.
TRUST = 0.99
#: Scores from here on count as toxic.
LIMIT = 0.3
#: Characters of a long text that are read at a time, up to the next blank.
PIECE = 1 << 20

_word = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> Counter[str]:
    """How often each word occurs in the whole text, in lower case."""
    found: Counter[str] = Counter()
    at = 0
    while at < len(text):
        end = text.find(" ", at + PIECE)
        end = len(text) if end < 0 else end
        found.update(_word.findall(text[at:end].lower()))
        at = end
    return found


def beginnings(word: str) -> list[str]:
    return [word[:n] for n in LETTERS if n <= len(word)] or [word]


def start_marks(text: str) -> list[tuple[str, int]]:
    """The beginnings of the text's words, each with every number of ``TIMES`` that it reaches."""
    found: Counter[str] = Counter()
    for word, n in words_of(text).items():
        for s in beginnings(word):
            found[s] += n
    return [(s, least) for s, n in found.items() for least in TIMES if n >= least]


class Marker:
    """Finds the marks of a text: the numbers of the lexicons, patterns and word beginnings that it holds."""

    def __init__(self, starts: list[tuple[str, int]]):
        self.patterns = [re.compile(p) for p in PATTERNS.values()]
        self.listed = {w: k for k, words in enumerate(LEXICONS.values()) for w in words.split()}
        first = len(LEXICONS) + len(PATTERNS)
        self.starts = {s: first + k for k, s in enumerate(starts)}
        self.read = {s for s, _ in starts}
        self.known: dict[str, tuple[str, ...]] = {}

    def marks(self, text: str | None) -> list[int]:
        text = text or ""
        found = {len(LEXICONS) + k for k, p in enumerate(self.patterns) if p.search(text)}
        if len(self.known) > 500_000:
            self.known = {}
        words, counts = words_of(text), Counter()
        for word, n in words.items():
            if (own := self.known.get(word)) is None:
                own = self.known[word] = tuple(s for s in beginnings(word) if s in self.read)
            for s in own:
                counts[s] += n
        found.update(self.listed[w] for w in self.listed.keys() & words.keys())
        found.update(self.starts[s, least] for s, n in counts.items() for least in TIMES if n >= least and (s, least) in self.starts)
        return sorted(found)


def sample_texts(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """(text, toxic) of at most ``rows`` texts for each label (1, 0 or null), chosen by a hash of their ids.

    Of several labels of one document the highest counts. Documents without an id have no label.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("_toxic"))
    ids = docs.where("doc_id is not null").select("doc_id").distinct().join(known, "doc_id", "left")
    # Ids are few of many here: narrow ranges of the hash are taken first, so that no window holds a large group.
    counts = {r["_toxic"]: r["n"] for r in ids.groupBy("_toxic").agg(F.count("*").alias("n")).collect()}  # three rows
    place = F.xxhash64("doc_id") / float(1 << 64) + 0.5
    share = F.coalesce(*(F.when(F.col("_toxic").eqNullSafe(F.lit(k)), F.lit(2 * rows / n)) for k, n in counts.items()), F.lit(1.0))
    nth = F.row_number().over(Window.partitionBy("_toxic").orderBy(place, "doc_id"))
    chosen = ids.where(place <= share).withColumn("_nth", nth).where(F.col("_nth") <= rows).drop("_nth")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("_toxic").alias("toxic"))


def telling_starts(sample: DataFrame, most: int = MARKS) -> list[tuple[str, int]]:
    """The word beginnings, and how often they must occur, that more toxic texts have than chance allows; the most telling first.

    They are compared by the likelihood ratio of their two rates. Its limit
    grows with the number that is tried, so that few pass by chance.
    """
    sizes = {r["toxic"]: r["n"] for r in sample.where("toxic is not null").groupBy("toxic").agg(F.count("*").alias("n")).collect()}  # two rows
    if len(sizes) < 2:
        return []

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[tuple[str, int]] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(start_marks(text or ""))
        yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["start", "least", "n"])

    tried = sample.where("toxic = 1").mapInPandas(count, "start string, least int, n long").groupBy("start", "least").agg(F.sum("n").alias("n")).checkpoint()
    often = [tuple(r) for r in tried.where(F.col("n") > 2).orderBy(F.desc("n"), "start", "least").limit(CANDIDATES).collect()]
    first = len(LEXICONS) + len(PATTERNS)

    def count_again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marker, found = Marker([(s, least) for s, least, _ in often]), Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(m - first for m in marker.marks(text) if m >= first)
        yield pd.DataFrame([*found.items()], columns=["place", "n"])

    others = dict(sample.where("toxic = 0").mapInPandas(count_again, "place int, n long").groupBy("place").agg(F.sum("n")).collect())
    limit = 2 * math.log(max(2, tried.count())) + 4
    rated = [(likelihood_ratio(n, sizes[1], others.get(k, 0), sizes[0]), s, least) for k, (s, least, n) in enumerate(often)]
    return [(s, least) for ratio, s, least in sorted(rated, key=lambda r: (-r[0], *r[1:])) if ratio > limit][:most]


def likelihood_ratio(a: int, of_a: int, b: int, of_b: int) -> float:
    """How much likelier ``a`` of ``of_a`` and ``b`` of ``of_b`` are with two rates than with one; 0 if the first rate isn't higher."""
    if a * of_b <= b * of_a:
        return 0.0
    told = lambda k, n, rate: k * math.log(k / (n * rate)) if k else 0.0
    rate = (a + b) / (of_a + of_b)
    return 2 * sum(told(k, n, rate) + told(n - k, n, 1 - rate) for k, n in ((a, of_a), (b, of_b)))


def choose_voters(starts: list[tuple[str, int]], most: int = VOTERS) -> list[int]:
    """The numbers of the marks that vote: lexicons, patterns, and the most telling of word beginnings that contain each other."""
    chosen: list[tuple[str, int]] = []
    for s in starts:
        if len(chosen) < most and not any(s[0].startswith(c) or c.startswith(s[0]) for c, _ in chosen):
            chosen.append(s)
    first = len(LEXICONS) + len(PATTERNS)
    return [*range(first), *(first + starts.index(c) for c in chosen)]


@dataclass
class LabelModel:
    """What the votes tell: the share of toxic texts, each voter's rates on both kinds, and the voter that each depends on."""

    share: float
    rates: np.ndarray  # (2, voters): how often each votes on other and on toxic texts
    leans_on: list[int]  # -1: on none
    toxic: np.ndarray  # each text's probability


def explain_votes(votes: np.ndarray, labels: np.ndarray, first_guess: np.ndarray, rounds: int = 50) -> LabelModel:
    """Fits the hidden truth behind ``votes`` (texts x voters, true: votes for toxic) by expectation maximization.

    ``labels`` says what people think: 1, 0 or nan.

    Voters that agree more than the truth explains are tied in a tree: each may lean on
    one other voter, chosen by how much that tells about its vote when the truth is known.
    """
    on = votes.astype(float)
    both = np.stack([1 - on, on])  # (2, texts, voters)
    toxic, n, m = first_guess.astype(float), *votes.shape
    labelled, said = ~np.isnan(labels), np.nan_to_num(labels)
    rates, leans_on, share = np.zeros((2, m)), [-1] * m, 0.5
    for _ in range(rounds):
        weight = np.stack([1 - toxic, toxic])  # (2, texts)
        total = weight.sum(axis=1)
        share = (total[1] + 1) / (n + 2)
        rates = (weight @ on + 0.1) / (total[:, None] + 0.2)
        # joint[y, a, b, i, j]: how likely voter i does a and voter j does b, given y.
        joint = np.einsum("yt,ati,btj->yabij", weight, both, both, optimize=True) + 0.05
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        alone = np.stack([joint[:, a].sum(axis=1) for a in (0, 1)], axis=1)  # (y, a, i, j)
        other = np.stack([joint[:, :, b].sum(axis=1) for b in (0, 1)], axis=1)
        told = np.einsum("y,yabij->ij", total / n, joint * np.log(joint / (alone[:, :, None] * other[:, None])))
        leans_on = _tree(told, 3.84 / (2 * n))  # chance alone exceeds this in one of 20 pairs
        judged = np.stack([np.where(said, 1 - TRUST, TRUST), np.where(said, TRUST, 1 - TRUST)])
        chance = np.log([[1 - share], [share]]) + labelled * np.log(judged)
        for i, j in enumerate(leans_on):
            own = np.stack([1 - rates[:, i], rates[:, i]], axis=1)  # (y, a)
            given = np.repeat(own[:, :, None], 2, axis=2) if j < 0 else joint[:, :, :, i, j] / joint[:, :, :, i, j].sum(axis=1, keepdims=True)
            chance += np.log(given)[:, votes[:, i].astype(int), votes[:, max(j, 0)].astype(int)]
        new = 1 / (1 + np.exp(np.clip(chance[0] - chance[1], -500, 500)))
        done = np.abs(new - toxic).max() < 1e-4
        toxic = new
        if done:
            break
    return LabelModel(float(share), rates, leans_on, toxic)


def _tree(told: np.ndarray, least: float) -> list[int]:
    """For each voter the one it leans on, so that the ties form trees which tell as much as possible."""
    m = len(told)
    parent, inside, best, via = [-1] * m, np.zeros(m, bool), np.full(m, -np.inf), np.full(m, -1)
    for _ in range(m):
        i = int(np.where(inside, -np.inf, np.where(best > -np.inf, best, -1e300)).argmax())
        inside[i] = True
        parent[i] = int(via[i]) if best[i] >= least else -1
        closer = told[i] > best
        best, via = np.where(closer, told[i], best), np.where(closer, i, via)
    return parent


def fit_linear(marks: np.ndarray, toxic: np.ndarray, ridge: float = 1e-4, steps: int = 600) -> tuple[np.ndarray, float]:
    """Logistic weights for marks (texts x marks), and their base, that tell each text's probability best.

    Every mark speaks for toxicity, so no weight is below zero. The steps are those of
    accelerated gradient descent, cut off at zero.
    """
    x = np.column_stack([marks, np.ones(len(marks), bool)]).astype(np.float32)
    penalty = np.append(np.full(marks.shape[1], ridge), 0.0)
    along = np.ones(x.shape[1])
    for _ in range(20):  # the steepest curvature, by power iteration
        along = x.T @ (x @ (along / np.linalg.norm(along)))
    pace = 1 / (np.linalg.norm(along) / (4 * len(x)) + ridge)
    weights = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - toxic) / len(x) + penalty * ahead
        new = ahead - pace * slope
        new[:-1] = np.maximum(new[:-1], 0)
        ahead, weights = new + k / (k + 3) * (new - weights), new
    return weights[:-1], float(weights[-1])


@dataclass
class Classifier:
    """A weight for each mark, and what a text without marks starts from."""

    starts: list[tuple[str, int]]
    weights: list[float]
    base: float

    def column(self, text: Column) -> Column:
        """Each text's score, from 0 to 1."""
        starts, weights, base = self.starts, np.array(self.weights), self.base

        @F.pandas_udf("double")
        def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            marker = Marker(starts)
            for batch in texts:
                sums = np.array([base + weights[marker.marks(t)].sum() for t in batch])
                yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -500, 500))))

        return score(text)


def cast_votes(marks: Sequence[list[int]], voters: list[int]) -> np.ndarray:
    """Which voters (columns) find their mark in each text."""
    place = {v: k for k, v in enumerate(voters)}
    votes = np.zeros((len(marks), len(voters)), bool)
    for row, own in enumerate(marks):
        votes[row, [place[m] for m in own if m in place]] = True
    return votes


def learn(docs: DataFrame, labels: DataFrame) -> Classifier:
    """A classifier from documents (doc_id, text) and labels (doc_id, toxic: 1 or 0).

    Where labels don't show both kinds, the lexicons alone decide.
    """
    sample = sample_texts(docs, labels).checkpoint()
    starts = telling_starts(sample)
    first = len(LEXICONS) + len(PATTERNS)

    @F.pandas_udf("array<int>")
    def marks(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        marker = Marker(starts)
        for batch in texts:
            yield pd.Series([marker.marks(t) for t in batch])

    seen = sample.select("toxic", marks("text").alias("marks")).toPandas()  # of bounded size
    given = seen["toxic"].astype("float").to_numpy()
    if not {0.0, 1.0} <= {*given[~np.isnan(given)]}:
        return Classifier([], [4.0] * len(LEXICONS) + [0.0] * len(PATTERNS), -3.0)
    votes = cast_votes(seen["marks"], choose_voters(starts))
    guess = np.where(np.isnan(given), np.where(np.delete(votes, range(len(LEXICONS), first), axis=1).any(axis=1), 0.9, 0.1), np.where(given == 1, 0.95, 0.05))
    toxic = explain_votes(votes, given, guess).toxic
    weights, base = fit_linear(cast_votes(seen["marks"], [*range(first + len(starts))]), toxic)
    return Classifier(starts, weights.tolist(), base)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring accuracy: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of (doc_id, text).

    The classifier learns from documents that aren't held out. A score tells how likely
    a text is to be labelled toxic; empty and null texts get the score of no marks.
    """
    classifier = learn(docs.where(~held_out(F.col("doc_id"))), labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), classifier.column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LIMIT).cast("int"))
