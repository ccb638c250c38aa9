"""Preparing text for training language models, as Spark jobs over a table of documents.

Each module holds one operator on any table with an id and a text column, and
the job that applies it to the tables of a folder:

* ``secrets``          credentials and other high-entropy strings in texts.
* ``repeated_text``    passages that occur more than once anywhere in the corpus.
* ``search``           exact BM25 search of a query set over all documents.
* ``fingerprints``     locality-sensitive digests that tell how alike two texts are.
* ``language``         language of each text, word by word, also where it switches.
* ``mixing``           how often each document is taken so that sources meet their weights.
* ``licenses``         licence notices and how far their wording departs from the standard one.
* ``near_duplicates``  groups of near-identical documents by SimHash.
* ``packing``          fixed-length token sequences with little padding.
* ``manifest``         one digest for a whole dataset, and a proof for each row.
* ``passages``         passages that an earlier document already has, word for word.
* ``phrases``          frequent phrases, and those whose words attract each other.
* ``reputation``       hosts to block or allow, from rules and labelled pages.

Nothing else in the library imports this package.
"""
