"""Text corpus preprocessing for language model training.

The operators take documents with `doc_id` and `text` columns. Unless documented otherwise:

- null text is treated as empty, and text of any length is processed without truncation;
- all input columns are preserved, and an added column replaces an input column of the same name;
- rows with the same `doc_id` and text are duplicates of one document and get the same result;
- empty input produces an empty result.
"""
