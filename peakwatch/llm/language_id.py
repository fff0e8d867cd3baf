"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length byte windows, the strongest
response of each filter is kept (max pooling) and a softmax layer turns these
into language probabilities.  The network is trained with NumPy on a bounded
sample of labelled text and then scores every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 6
LETTER = regex.compile(r"\p{L}")
#: 1 for bytes that letters are made of: A-Z, a-z and every byte of a multi-byte character.
LETTER_BYTES = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)]).astype(np.float32)


class ByteConvNet:
    """Embedding, convolutions of ``WIDTHS``, max pooling and softmax."""

    def __init__(self, classes: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.classes = classes
        self.weights = {"embed": rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32)}
        for width in WIDTHS:
            self.weights[f"filter{width}"] = draw(width * EMBEDDING, FILTERS)
        self.weights["bias"] = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.weights["dense"] = draw(len(WIDTHS) * FILTERS, len(classes))
        self.weights["prior"] = np.zeros(len(classes), np.float32)

    def _pooled(self, windows: np.ndarray):
        """Pooled responses, and per width the unrolled input and the winning offsets."""
        embedded, pooled, trace = self.weights["embed"][windows], [], []
        for width in WIDTHS:
            steps = windows.shape[1] - width + 1
            unrolled = np.concatenate([embedded[:, j:j + steps] for j in range(width)], axis=2)
            response = (unrolled.reshape(-1, width * EMBEDDING) @ self.weights[f"filter{width}"]).reshape(
                len(windows), steps, FILTERS)
            pooled.append(response.max(axis=1))
            trace.append((unrolled, response))
        return np.maximum(np.concatenate(pooled, axis=1) + self.weights["bias"], 0), trace

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Softmax over the classes for each row of bytes, a bounded number of rows at a time."""
        out = []
        for at in range(0, len(windows), 128):
            logits = self._pooled(windows[at:at + 128])[0] @ self.weights["dense"] + self.weights["prior"]
            scaled = np.exp(logits - logits.max(axis=1, keepdims=True))
            out.append(scaled / scaled.sum(axis=1, keepdims=True))
        return np.concatenate(out)

    def gradients(self, windows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        w, n = self.weights, len(windows)
        hidden, trace = self._pooled(windows)
        logits = hidden @ w["dense"] + w["prior"]
        scaled = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = scaled / scaled.sum(axis=1, keepdims=True)
        error[np.arange(n), target] -= 1
        error /= n
        back = (error @ w["dense"].T) * (hidden > 0)
        grads = {"dense": hidden.T @ error, "prior": error.sum(axis=0), "bias": back.sum(axis=0)}
        embed = np.zeros_like(w["embed"])
        rows = np.arange(n)[:, None]
        for k, width in enumerate(WIDTHS):
            unrolled, response = trace[k]
            best = response.argmax(axis=1)
            local = back[:, k * FILTERS:(k + 1) * FILTERS]
            chosen = unrolled[rows, best]
            grads[f"filter{width}"] = np.einsum("nfi,nf->if", chosen, local)
            into = np.einsum("nf,if->nfi", local, w[f"filter{width}"]).reshape(n, FILTERS, width, EMBEDDING)
            for j in range(width):
                np.add.at(embed, windows[rows, best + j], into[:, :, j])
        grads["embed"] = embed
        return grads

    def fit(self, windows: np.ndarray, target: np.ndarray, epochs: int, seed: int = 0) -> "ByteConvNet":
        """Adam over shuffled batches of 64 windows."""
        rng, step = np.random.default_rng(seed), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // 64)):
                step += 1
                for k, g in self.gradients(windows[batch], target[batch]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    scale = np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-7
                    self.weights[k] -= (0.01 * (first[k] / (1 - 0.9 ** step)) / scale).astype(np.float32)
        return self


def byte_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every text cut into zero-padded windows of ``WINDOW`` bytes, and each text's first window."""
    data = [t.encode("utf-8", "replace") for t in texts]
    counts = np.array([max(1, -(-len(d) // WINDOW)) for d in data])
    joined = b"".join([d.ljust(c * WINDOW, b"\0") for d, c in zip(data, counts.tolist())])
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), np.concatenate([[0], np.cumsum(counts)[:-1]])


def labelled_sample(labelled: DataFrame, text: str, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of ``key``, with one passage of each text.

    The passage starts at a hashed position, so endings are seen as often as beginnings.
    """
    known = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    if not counts:
        return known.select(F.col(label).alias("label"), F.col(text).alias("passage"))
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, per_label / n)])
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) / 1_000_000
    begin = F.pmod(F.xxhash64(F.lit("begin"), F.col(key)), F.greatest(F.length(text) - WINDOW, F.lit(0)) + 1)
    return (known.where(draw < F.element_at(share, F.col(label)))
            .select(F.col(label).alias("label"), F.substring(F.col(text), (begin + 1).cast("int"), F.lit(WINDOW)).alias("passage")))


def train(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
          per_label: int = 1500, epochs: int = 4) -> ByteConvNet:
    """Fit the network on a bounded sample: about ``per_label`` labelled passages for each language.

    Every passage is used whole and once more cut to a short piece, so short
    texts are recognised too.  Without labelled text the network has no classes.
    """
    sample = labelled_sample(labelled, text, label, key, per_label).toPandas().sort_values(["label", "passage"])
    classes = sorted(set(sample["label"]))
    if not classes:
        return ByteConvNet([])
    rng = np.random.default_rng(0)
    texts, target = sample["passage"].tolist(), np.searchsorted(classes, sample["label"].to_numpy(object))
    short = [t[:n] for t, n in zip(texts, rng.integers(12, 80, len(texts)).tolist())]
    windows = [d.encode("utf-8", "replace")[:WINDOW].ljust(WINDOW, b"\0") for d in texts + short]
    matrix = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WINDOW)
    return ByteConvNet(classes).fit(matrix, np.concatenate([target, target]), epochs)


def identify(docs: DataFrame, model: ByteConvNet, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from all windows of the whole text.

    A text's probabilities are the mean over its windows, weighted by their
    letters.  Null texts and texts without a letter are ``und`` with score 0,
    as is every text when the model knows no language.  Existing columns of the
    two names are replaced.
    """
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=texts.index)
            known = np.array([bool(t and LETTER.search(t)) for t in texts], bool)
            if known.any() and model.classes:
                values, languages, scores = texts[known].tolist(), [], []
                for at in range(0, len(values), 500):
                    windows, first = byte_windows(values[at:at + 500])
                    letters = LETTER_BYTES[windows].sum(axis=1) + 1e-3
                    total = np.add.reduceat(model.probabilities(windows) * letters[:, None], first, axis=0)
                    total /= np.add.reduceat(letters, first)[:, None]
                    languages += [model.classes[k] for k in total.argmax(axis=1)]
                    scores += np.clip(total.max(axis=1), 0, 1).tolist()
                out.loc[known, "lang_pred"], out.loc[known, "score"] = languages, scores
            yield out

    found = F.pandas_udf(predict, "lang_pred string, score double")(F.col(text))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*others, found.alias("_found")).select(*others, "_found.lang_pred", "_found.score")
