"""Text corpus preparation for LLM training: filtering, scanning, dedup, mixing and tokenization.

Every operator takes a DataFrame with `doc_id` and `text`; some also read `lang` or `source`.
Unless an operator documents otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD;
- a null id, language or source is treated as a regular value and sorts last;
- each input row produces one output row, including duplicates, and empty input gives empty output;
- other columns are never read, and are overwritten if they share a name with an output column.

Nothing else in the library depends on this package.
"""
