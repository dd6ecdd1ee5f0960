"""Toxicity scoring with weak supervision (Ratner et al., "Snorkel", VLDB 2018).

Labelling functions based on lexicons and patterns vote on each document (`voters`). A generative
model estimates their accuracies and correlations (`label_model`), and a linear classifier is
trained on its probabilistic labels (`classifier`). `scoring` runs these steps on Spark.
"""
