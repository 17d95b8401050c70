SELECT *
FROM $risk_analysis labelled(doc_no, doc_cycl, 제품명, 제품유형, 제조국, 제조일자, 유통기한, 안전인증번호, 제품허가번호,
    회수조치내용, 회수조치코드, 신고일자, 통보일자, 회수시작일,
    부적합검사항목, 부적합검사규격, 부적합검사결과, 업체유형,
    업체명, 사업자등록번호, 업체주소, 위해상품여부, 위험도등급)
