"""Models trained on Spark for segmentation, forecasting, product names and lost revenue."""
