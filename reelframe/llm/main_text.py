"""The main text of web pages, found by a recurrent labeller of text blocks.

A page is a sequence of blocks.  Two LSTM layers read it, one from each end, so
the label of a block rests on everything before and after it: a paragraph inside
a list of reader comments looks like any other until its surroundings are known.
The labeller is fitted with numpy on pages made from templates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.page_blocks import FEATURES, page_blocks
from reelframe.llm.page_templates import MARK, training_pages

#: Blocks read side by side, counting the padding of shorter pages.
SIDE_BY_SIDE = 8192


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(inputs by step and page, which steps hold a block, the step of each block
    when a page is read from its end)."""
    sizes = np.array([len(p) for p in pages])
    inputs = np.zeros((sizes.max(), len(pages), pages[0].shape[1]), np.float32)
    for i, page in enumerate(pages):
        inputs[:len(page), i] = page
    step = np.arange(sizes.max())[:, None]
    return inputs, step < sizes, np.where(step < sizes, sizes - 1 - step, step)


def _forward(inputs: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
    """Outputs of one LSTM layer for each step, and what its gradients need.  The
    rows of ``weights`` are those of inputs, outputs and bias; the columns those of
    the input, forget and output gates and the new content."""
    n_in, size = inputs.shape[2], weights.shape[1] // 4
    ready = inputs @ weights[:n_in] + weights[-1]
    output = cell = np.zeros((inputs.shape[1], size), np.float32)
    outputs, kept = np.empty((*inputs.shape[:2], size), np.float32), []
    for step in range(len(inputs)):
        sums = ready[step] + output @ weights[n_in:-1]
        gates, new = _sigmoid(sums[:, :3 * size]), np.tanh(sums[:, 3 * size:])
        before, last = cell, output
        cell = gates[:, size:2 * size] * before + gates[:, :size] * new
        bent = np.tanh(cell)
        output = outputs[step] = gates[:, 2 * size:] * bent
        kept.append((gates, new, before, last, bent))
    return outputs, kept


def _backward(inputs: np.ndarray, weights: np.ndarray, kept: list, wanted: np.ndarray) -> np.ndarray:
    """Gradient of ``weights`` from the gradients ``wanted`` of the outputs."""
    n_in, size = inputs.shape[2], weights.shape[1] // 4
    sums = np.empty((*inputs.shape[:2], 4 * size), np.float32)
    recurrent = np.zeros((size, 4 * size), np.float32)
    output = cell = np.zeros((inputs.shape[1], size), np.float32)
    for step in range(len(inputs) - 1, -1, -1):
        gates, new, before, last, bent = kept[step]
        enter, forget, leave = gates[:, :size], gates[:, size:2 * size], gates[:, 2 * size:]
        output = output + wanted[step]
        cell = cell + output * leave * (1 - bent**2)
        toward = np.concatenate([cell * new, cell * before, output * bent], axis=1) * gates * (1 - gates)
        sums[step] = np.concatenate([toward, cell * enter * (1 - new**2)], axis=1)
        recurrent += last.T @ sums[step]
        output, cell = sums[step] @ weights[n_in:-1].T, cell * forget
    return np.concatenate([np.tensordot(inputs, sums, ((0, 1), (0, 1))), recurrent, sums.sum(axis=(0, 1))[None]])


@dataclass
class BlockLabeller:
    """Weights of the layer read forwards, the one read backwards, and the label."""

    weights: list[np.ndarray]

    def _label(self, pages: list[np.ndarray]):
        inputs, real, turned = _padded(pages)
        column = np.arange(len(pages))
        backwards = inputs[turned, column]
        one, kept_one = _forward(inputs, self.weights[0])
        other, kept_other = _forward(backwards, self.weights[1])
        both = np.concatenate([one, other[turned, column]], axis=2)
        chances = _sigmoid(both @ self.weights[2][:-1, 0] + self.weights[2][-1, 0])
        return chances, (inputs, backwards, real, turned, column, kept_one, kept_other, both)

    def chances(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, how likely each of its blocks is main text."""
        found = [np.zeros(0, np.float32)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            n = max(1, SIDE_BY_SIDE // len(pages[order[-1]]))
            now, order = order[-n:], order[:-n]
            labels, _ = self._label([pages[i] for i in now])
            for column, i in enumerate(now):
                found[i] = labels[:len(pages[i]), column]
        return found

    def gradients(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> list[np.ndarray]:
        chances, (inputs, backwards, real, turned, column, kept_one, kept_other, both) = self._label(pages)
        wrong = np.zeros_like(chances)
        for i, page in enumerate(labels):
            wrong[:len(page), i] = chances[:len(page), i] - page
        wrong /= real.sum()
        size = both.shape[2] // 2
        last = np.concatenate([np.tensordot(both, wrong, ((0, 1), (0, 1))), [wrong.sum()]])[:, None]
        out = wrong[:, :, None] * self.weights[2][:-1, 0]
        return [
            _backward(inputs, self.weights[0], kept_one, out[:, :, :size]),
            _backward(backwards, self.weights[1], kept_other, out[turned, column][:, :, size:]), last,
        ]


def marked_blocks(page: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the blocks of a training page."""
    texts, _ = page_blocks(page)
    return page_blocks(page.replace(MARK, ""))[1], np.array([t.startswith(MARK) for t in texts], np.float32)


def fit_block_labeller(n_pages: int = 1200, passes: int = 4, size: int = 20, seed: int = 7) -> BlockLabeller:
    """A labeller with ``size`` cells in each direction, fitted on ``n_pages``
    template pages by Adam with steps that shrink to nothing.  The same arguments give the same labeller."""
    chance = np.random.default_rng(seed)
    pages = [marked_blocks(p) for p in training_pages(n_pages, seed)]
    pages = [p for p in pages if len(p[0])]
    shapes = [(FEATURES + size + 1, 4 * size), (FEATURES + size + 1, 4 * size), (2 * size + 1, 1)]
    weights = [(chance.standard_normal(s) * 0.1).astype(np.float32) for s in shapes]
    for layer in weights[:2]:
        layer[-1, size:2 * size] = 1  # cells remember at first
    model, means, squares, step = BlockLabeller(weights), [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(passes):
        # Pages of like length train together, in random order.
        order = np.argsort([len(p[0]) + chance.random() for p in pages]).tolist()
        groups = [order[i:i + 24] for i in range(0, len(order), 24)]
        for number in chance.permutation(len(groups)):
            group, step = [pages[i] for i in groups[number]], step + 1
            for i, slope in enumerate(model.gradients([p[0] for p in group], [p[1] for p in group])):
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.99 * squares[i] + 0.01 * slope**2
                move = means[i] / (1 - 0.9**step) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8)
                model.weights[i] -= (0.015 * (1 - step / (passes * len(groups) + 1)) * move).astype(np.float32)
    return model


def extract_main_text(pages: DataFrame, model: BlockLabeller | None = None, html_column: str = "html") -> DataFrame:
    """``pages`` with ``html`` replaced by ``main_text``: the blocks of each page that
    are more likely main text than not, in page order, joined by blank lines.

    Character references are decoded and white space inside a block becomes one
    space; nothing else is changed or left out.  NULL and empty pages, and pages
    without main text, give an empty text.  Without a ``model``, one is fitted.  A column
    of the name ``main_text`` is replaced."""
    model = model or fit_block_labeller()
    others = [c for c in pages.columns if c not in (html_column, "main_text")]
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("page"), F.coalesce(F.col(html_column), F.lit("")).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                blocks = [page_blocks(page) for page in part.column("html").to_pylist()]
                labels = model.chances([features for _, features in blocks])
                found = ["\n\n".join(t for t, p in zip(texts, chances, strict=True) if p > 0.5) for (texts, _), chances in zip(blocks, labels, strict=True)]
                yield pa.record_batch([part.column("page"), pa.array(found, pa.string())], ["page", "main_text"])

    schema = rows.select("page", F.lit("").alias("main_text")).schema
    return rows.mapInArrow(extract, schema).select("page.*", "main_text")
