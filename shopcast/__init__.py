"""Spark-native retail order analytics and forecasting.

The package turns raw e-commerce order-line exports into clean lines, orders,
gap-free daily series and model feature matrices, answers the shop's revenue,
basket, pricing and seasonality reports, and trains and applies per-series
random-forest and seasonal ARIMA forecasters.  Every operator is a DataFrame
transformation keyed by shop (and product category where it applies), so the
same code serves one shop on a laptop or thousands on a cluster.
"""

__version__ = "0.1.0"
