"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents (an integer ``doc_id`` and ``text``) or of web pages
(``page_id``, ``url`` and ``html``). Unless documented otherwise, each operator:

* treats null text as empty and never truncates text, regardless of length;
* returns one row per input row, so empty input produces empty output;
* produces identical results for identical rows;
* preserves other columns, but overwrites any that share a name with an output column.

Nothing outside this package imports it.
"""
