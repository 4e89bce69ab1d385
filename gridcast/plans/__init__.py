"""Composed jobs: master tables, cleaning, wide layout, forecasting, stages and reports."""
