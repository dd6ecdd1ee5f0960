"""Jobs that compose operators into pipelines, from inputs to published outputs.

Every job can be interrupted at any point and safely rerun.
"""
