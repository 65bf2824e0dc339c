"""Operators that prepare a text corpus for training a language model.

| Module | Operator |
|---|---|
| `fertility` | Quality filtering by tokenizer fertility on public vocabularies |
| `toxicity` | A toxicity classifier that treats identity terms equally |
| `jaccard` | Near-duplicate text detection using MinHash with Bayesian pruning |
| `lattice` | Near-duplicate embedding detection using E8 lattice hashing |
| `secret_scan` | Secret detection using patterns and sliding-window entropy |
| `url_filter` | Allowlists and blocklists as a Bloom filter cascade |
| `lm_scoring` | Log probabilities under a causal self-attention model |
| `viterbi` | SentencePiece encoding (streaming Viterbi) and decoding |
| `packing` | Training sequence packing using vector best-fit |
| `sharding` | Sharding using consistent hashing with bounded loads |

`queries` applies each to a folder of tables. Nothing else in the library imports this package.
"""
