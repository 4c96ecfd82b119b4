-- An expression: `packid` as corrected for `city`.
CASE
    WHEN packid = '0060212' AND city IN ('玄京', '樾宁') THEN '0060206'
    WHEN packid = '0243304' AND city = '玄京' THEN '0243302'
    WHEN packid = '0243306' THEN '0243304'
    WHEN packid = '1065108' THEN if(city = '玄京', '1065106', '1065102')
    WHEN packid = '3145210' AND city = '玄京' THEN '3145208'
    ELSE packid
END
