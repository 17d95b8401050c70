SELECT p.doc_no, p.doc_cycl, prdct_nm AS product_name,
       icpt_insp_artcl_cn AS test_item, icpt_insp_spcfct_cn AS test_spec, icpt_insp_rslt_cn AS test_result
FROM $graded_products p
LEFT JOIN recall_inspection i ON folded(i.doc_no) = p.document AND i.doc_cycl = p.doc_cycl
WHERE complete
