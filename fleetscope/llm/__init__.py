"""Operators that prepare text for language-model training, each a Spark job over a documents table.

Modules: near-duplicate and repeated-passage removal (``neardup``, ``repeats``), benchmark
decontamination (``decontaminate``), licence scans (``licences``), toxicity (``toxicity``),
personal data (``personal_data``), fingerprints (``fingerprints``), sharding (``shards``),
subword pieces (``pieces``), language-model scores (``language_model``), mixing of sources
(``mixing``), fill-in-middle texts (``infilling``) and differences between sources (``divergence``).
``queries`` applies each of them to the tables of one folder.
"""
