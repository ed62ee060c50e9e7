"""Regression training and evaluation: formula search, a single-neuron ReLU model and feature importance."""
