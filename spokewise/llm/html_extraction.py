"""Main text of web pages, by a linear-chain conditional random field over their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.common import read_table
from spokewise.llm.html_blocks import Block, read_blocks
from spokewise.llm.labelled_pages import labelled_pages

NAME_PARTS = re.compile("[a-z]+")


def features_of_path(path: tuple[str, ...]) -> list[str]:
    """Each open element, and each part of their classes and ids; headers and footers of an article are told from the page's."""
    found, place = [], ""
    for element in path:
        tag, _, names = element.partition(" ")
        found += [f"in {tag}{place if tag in ('header', 'footer') else ''}", *(f"named {part}" for part in NAME_PARTS.findall(names))]
        if tag in ("article", "main"):
            place = f" of {tag}"
    return list(dict.fromkeys(found))


def form(block: Block) -> tuple[int, int]:
    """How long the text is and how much of it is linked, both in steps."""
    return min(9, len(block.text).bit_length()), round(3 * block.linked)


def features_of_text(blocks: list[Block]) -> list[list[str]]:
    """For each block the form of its text, not its words, and how it stands among the others of the page."""
    plain = Counter()
    for block in blocks:
        if "head" not in block.path:
            plain[block.within] += round(len(block.text) * (1 - block.linked))
    most, total, before = max(plain.values(), default=0) or 1, sum(plain.values()) or 1, 0
    title = next((block.text for block in blocks if block.path and block.path[-1] == "title"), "")
    titled = ["head" not in b.path and title.startswith(b.text) and 2 * len(b.text) >= len(title) for b in blocks]
    beside_title = {block.within for block, is_title in zip(blocks, titled) if is_title}
    forms, found, begun = [form(block) for block in blocks], [], "no" if any(titled) else "unknown"
    for k, (block, (length, linked)) in enumerate(zip(blocks, forms)):
        share = min(4, (most // max(1, plain[block.within])).bit_length())
        begun = "yes" if titled[k] else begun
        last = forms[k - 1] if k else ("none", "none")
        following = forms[k + 1] if k + 1 < len(forms) else ("none", "none")
        found.append([f"length {length}", f"linked {linked}", f"ends {'stop' if block.text[-1] in '.!?:\"' else 'open'}",
                      f"form {length // 2} {linked}", f"share {share}", f"share {share} begun {begun}", f"share {share} form {length // 2} {linked}",
                      f"after {last[0]}", f"after linked {last[1]}", f"before {following[0]}", f"before linked {following[1]}",
                      f"done {4 * before // total}", f"titled {titled[k]}",
                      f"beside title {block.within in beside_title}", f"begun {begun}", f"sign {block.text[0] in '©®'}"])
        before += 0 if "head" in block.path else round(len(block.text) * (1 - block.linked))
    return found


@dataclass
class BlockTagger:
    """Weights of a two-label chain: 1 for main text, 0 for the rest."""

    number: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray
    of_path: dict[tuple[str, ...], float] = field(default_factory=dict)

    def margin(self, block: Block, of_text: list[str]) -> float:
        """How much the block's place and its features ``of_text`` speak for label 1."""
        if block.path not in self.of_path:
            if len(self.of_path) > 100_000:
                self.of_path.clear()
            self.of_path[block.path] = self._sum(features_of_path(block.path))
        return self.of_path[block.path] + self._sum(of_text)

    def _sum(self, names: Iterable[str]) -> float:
        return float(sum(self.weights[self.number[name]] for name in names if name in self.number))

    def decode(self, blocks: list[Block]) -> list[int]:
        """The likeliest sequence of labels (Viterbi)."""
        (stay0, to1), (to0, stay1) = self.steps.tolist()
        best0, best1, back = 0.0, 0.0, []
        for k, (block, of_text) in enumerate(zip(blocks, features_of_text(blocks))):
            if k:
                from0, from1 = best0 + stay0 < best1 + to0, best0 + to1 < best1 + stay1
                back.append((from0, from1))
                best0, best1 = max(best0 + stay0, best1 + to0), max(best0 + to1, best1 + stay1)
            best1 += self.margin(block, of_text)
        labels = [int(best1 > best0)] if blocks else []
        for choice in reversed(back):
            labels.append(int(choice[labels[-1]]))
        return labels[::-1]

    def main_text(self, html: str) -> str:
        blocks = read_blocks(html)
        return "\n".join(block.text for block, label in zip(blocks, self.decode(blocks)) if label)


def label_blocks(blocks: list[Block], main_text: str) -> list[int]:
    """1 for the blocks that are, in order, the lines of ``main_text``."""
    lines, at, labels = [" ".join(line.split()) for line in main_text.split("\n")], 0, []
    for block in blocks:
        # The head of a page repeats its title, which is not yet the text.
        main = at < len(lines) and block.text == lines[at] and "head" not in block.path
        labels.append(int(main))
        at += main
    return labels


def train_tagger(pages: Iterable[tuple[str, str]], epochs: int = 12, rate: float = 0.3, decay: float = 1e-4) -> BlockTagger:
    """Fit the chain to (html, main text) pages by gradient steps on the likelihood of their labels."""
    number: dict[str, int] = {}
    examples = []
    for html, text in pages:
        blocks = read_blocks(html)
        if blocks:
            rows = [[number.setdefault(name, len(number)) for name in [*features_of_path(b.path), *of_text]]
                    for b, of_text in zip(blocks, features_of_text(blocks))]
            examples.append((np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows),
                             np.array(label_blocks(blocks, text))))
    weights, steps = np.zeros(len(number)), np.zeros((2, 2))
    weight_sum, step_sum = np.full(len(number), 1e-2), np.full((2, 2), 1e-2)
    for _ in range(epochs):
        for own, used, labels in examples:
            margins = np.bincount(own, weights[used], minlength=len(labels))
            forward = np.zeros((len(labels), 2))
            backward = np.zeros((len(labels), 2))
            forward[0, 1] = margins[0]
            for k in range(1, len(labels)):
                forward[k] = np.logaddexp(forward[k - 1, 0] + steps[0], forward[k - 1, 1] + steps[1])
                forward[k, 1] += margins[k]
            for k in range(len(labels) - 2, -1, -1):
                ahead = backward[k + 1] + (0.0, margins[k + 1])
                backward[k] = np.logaddexp(steps[:, 0] + ahead[0], steps[:, 1] + ahead[1])
            total = np.logaddexp(*forward[-1])
            error = np.exp(forward[:, 1] + backward[:, 1] - total) - labels
            slope = np.bincount(used, error[own], minlength=len(weights)) + decay * weights
            weight_sum += slope ** 2
            weights -= rate * slope / np.sqrt(weight_sum)
            if len(labels) > 1:
                ahead = backward[1:] + np.stack([np.zeros(len(labels) - 1), margins[1:]], axis=1)
                pairs = np.exp(forward[:-1, :, None] + steps + ahead[:, None, :] - total).sum(axis=0)
                np.subtract.at(pairs, (labels[:-1], labels[1:]), 1)
                step_sum += pairs ** 2
                steps -= rate * pairs / np.sqrt(step_sum)
    return BlockTagger(number, weights, steps)


def main_text_of(tagger: BlockTagger, html: Column, spark: SparkSession) -> Column:
    """The main text of whole pages, a line for each block; empty for null, empty and textless pages."""
    shared = spark.sparkContext.broadcast(tagger)

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([shared.value.main_text(page) if page else "" for page in pages], dtype=object)

    return extract(html)


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with a tagger trained on the composed labelled pages."""
    pages = read_table(spark, tables_dir, "pages", "page_id", "url", "html")
    text = main_text_of(train_tagger(labelled_pages()), F.col("html"), spark)
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
