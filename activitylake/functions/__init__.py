"""Column expressions: number and flag parsing, the sensor JSON codec, text matching.

Every function returns a native ``Column`` so it runs inside whole-stage
code generation; none of them is a Python UDF.
"""
