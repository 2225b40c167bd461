"""Text corpus preprocessing for language model training.

======================  ==========================================================================
``html_text``           Main content extraction from the highest-scoring region of a web page
``language``            Word- and document-level language ID with a conditional random field
``quality``             Repetition statistics and per-host boilerplate line removal
``toxicity``            A classifier weakly supervised by lexicon and pattern labeling functions
``line_dedup``          Cross-document deduplication of line blocks, keeping the first occurrence
``near_duplicates``     Near-duplicate clustering with circulant MinHash and exact verification
``decontamination``     Benchmark contamination detection with rare seeds and local alignment
``bpe``                 Byte-level BPE encoding and decoding
``token_counts``        Exact token counts, with very large documents encoded in parallel chunks
``sharding``            Stable, balanced shard assignment using a lookup table
======================  ==========================================================================

All operators follow the same conventions:

- They take a DataFrame with ``doc_id`` and ``text`` (pages have ``page_id`` and ``html``).
- ``with_...`` functions return one row per input row, so empty input gives empty output. Existing
  columns are preserved, except that an added column replaces one of the same name.
- Texts are never truncated. A null text is treated as empty, and invalid UTF-8 bytes are decoded
  as U+FFFD.
- Intermediate tables are written to ``spark.checkpoint.dir`` so that jobs tolerate executor loss.
  As a result, operators that compare documents run eagerly.
"""
