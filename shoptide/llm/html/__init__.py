"""Main text extraction from web pages using a recurrent block labeller.

Each page is parsed into a sequence of leaf blocks (`blocks`). A bidirectional LSTM (`network`)
labels each block from its tag path and words, using the whole page as context. It is trained on a
crawl sample without manual labels (`lessons`) and then applied to all pages (`extraction`).
"""

from shoptide.llm.html.extraction import extract_main_text, learn_block_labeller

__all__ = ["extract_main_text", "learn_block_labeller"]
