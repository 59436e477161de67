"""Operators of feature selection: each takes DataFrames and returns DataFrames or fitted
MLlib stages.

* ``validation``  clean and quarantined rows, and their summary
* ``schema``      candidates, name routing, projection of chosen features
* ``split``       stratified tiles, holdout, folds, exact subsamples
* ``weights``     balanced class weights
* ``prep``        category codes, median and constant fills, feature vectors
* ``forest``      random-forest fits, scores, importances
* ``metrics``     confusion counts, threshold metrics, curve areas
* ``elimination`` quantile cut, top k and one elimination step
* ``forward``     mean fold F1 and the pick of a forward step
* ``reports``     importance, metric and selection histories
"""
