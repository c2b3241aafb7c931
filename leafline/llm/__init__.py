"""Text corpus preprocessing for language model training.

Document operators accept any DataFrame with an integer ``doc_id`` and a string ``text``. They preserve all
input rows and columns and add their own columns, replacing any with the same name. Null text is treated as
empty, and empty input produces empty output. Rows with duplicate IDs are each evaluated on their own text.
Operators that compare documents scan their input multiple times, so it should be a materialized table.
``queries`` applies each operator to the tables in a data directory.
"""
