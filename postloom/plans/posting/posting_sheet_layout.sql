SELECT snapshot, feed, invoice_no, line_no,
       blank AS NextApproverName, segment AS Text61, account AS AccountCode,
       unit_no AS CostCenterCode, blank AS Text69, process AS Text25, blank AS ProjectCode,
       blank AS Text21, comment AS LastComment, blank AS Text29, blank AS TaxPercent,
       net AS NetSum, vat AS TaxSum, gross AS GrossSum, tax_code AS TaxCode, blank AS Text65,
       accrual_start AS Date1, accrual_periods AS Num1, blank AS LatestApproverName,
       blank AS LatestReviewerName, blank AS Text41, blank AS Text37, blank AS Text39,
       blank AS Text1, blank AS Text2, blank AS Text3, blank AS Text17, net AS NetSumComp,
       gross AS GrossSumComp, blank AS Text42, blank AS MatchedNetSum, blank AS MatchedQuantity,
       blank AS OrderNumber, blank AS OrderRowNumber, blank AS Num10, blank AS Text24,
       blank AS Text49
FROM (SELECT *, NULL::VARCHAR AS blank FROM postings)
