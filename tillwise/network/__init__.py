"""Graph algorithms on the product association network, where links run from rule antecedents to consequents.

Each algorithm iterates joins and aggregations, materializing intermediate results in the shared folder.
"""
