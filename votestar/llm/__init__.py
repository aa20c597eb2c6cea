"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface and a job that runs
it over a whole table:

- ``shards`` -- equal-sized shards that never split a group of equal texts
- ``order_minhash`` -- fingerprints whose likeness follows edit distance
- ``archives`` -- web archives in ZIP packages, written and range-read
- ``packing`` -- fixed-length training sequences cut at good places
- ``byte_bpe`` -- byte-level BPE ids and their decoding
- ``neighbours`` -- nearest vectors by inner product
- ``substrings`` -- removal of passages that repeat across documents
- ``near_duplicates`` -- classes of nearly equal documents
- ``languages`` -- the languages of a document and their shares
- ``credentials`` -- secrets in texts
- ``sentence_pieces`` -- SentencePiece ids and their decoding
- ``fill_in_middle`` -- texts rearranged for filling in a middle part
- ``manifests`` -- a Merkle tree over a table, with a proof for each row

Nothing outside this package imports it.
"""
