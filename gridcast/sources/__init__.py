"""Readers and writers: landed tables, market documents, CSV files, model and prediction stores."""
