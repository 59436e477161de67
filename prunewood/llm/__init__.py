"""Operators that prepare text for training language models.

* ``fingerprints``   prefix-hash fingerprints of whole texts, span equality, common extensions
* ``licences``       a trained classifier of licence notices, confirmed against templates
* ``nearest``        exact top-k inner-product search by a Voronoi join
* ``packing``        documents cut and packed into training sequences of several lengths
* ``mixing``         sources mixed to target weights by nested hash thresholds
* ``similar``        groups of near-duplicate documents through a token-group matrix
* ``pages``          main text of web pages by template deduction per host
* ``toxicity``       a classifier chain over document categories
* ``repeats``        repeated passages found by content-defined chunking
* ``language_model`` class-based bigram scores of whole texts
* ``lexical``        exact ranked search for terms over blocked posting lists
* ``centroids``      centroid clustering on stored dot products
* ``best_fit``       documents packed whole into as few sequences as possible

``queries`` applies each of them to the tables of a folder.
"""
