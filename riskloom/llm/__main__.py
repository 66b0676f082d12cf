"""CLI for the corpus jobs: ``python -m riskloom.llm JOB --data-dir DIR --output DIR``."""

from riskloom.cli import main
from riskloom.llm import (
    boilerplate,
    chats,
    classifier,
    divergence,
    language,
    mixing,
    packing,
    similarity,
    top_k,
    warc,
)

MODULES = (
    warc,
    language,
    divergence,
    classifier,
    boilerplate,
    similarity,
    mixing,
    packing,
    chats,
    top_k,
)

if __name__ == "__main__":
    main(modules=MODULES)
