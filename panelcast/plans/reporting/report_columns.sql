-- The columns of the client report.
packid, channel, province, city, sale_quarter, atc3, atc4, market, molecule, product, pack_desc,
corp, amount, units, dosage_units, mat_label, city_en, class2, class3, product_cn, pack_form,
strength, pack_size, in_procurement, origin, awarded, maker_type, atc3_cn, amount_raw, units_raw,
dosage_units_raw, route
