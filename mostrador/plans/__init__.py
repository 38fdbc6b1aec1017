"""Business definitions shared across jobs, each written once as a lazy DataFrame plan.

Keys have the same name in every plan: `idventa` (sale), `idventa_menudeo` (retail sub-sale),
`idcliente` (the sale's customer), `id_salon` (the sub-sale's buyer), `idcatalogo` (product) and
`idsucursal` (branch).

The two price bases are never mixed: a sale's `total` is at distributor price, and a line's
`importe` is at retail price.
"""
