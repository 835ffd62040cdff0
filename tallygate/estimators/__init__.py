"""Statistics and models fitted on the sales history.

Training uses distributed aggregations. Only fixed-size model parameters are collected to the
driver.
"""
