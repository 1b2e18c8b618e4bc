"""Schemas of the JSON values landed by the property-management API.

Each nested JSON column or response record is parsed once with
``from_json`` against one of these DDL schemas. Money is decimal(24,9):
scale 9 like the warehouse it replaces, with headroom so sums keep scale.
"""

MONEY = "decimal(24,9)"

# raw_leads JSON columns
ASSIGNEE = "struct<uid:string,type:string>"
LEAD_METADATA = "struct<createdUtcDateTime:string,updatedUtcDateTime:string>"
GUEST_INFORMATION = (
    "struct<firstName:string,lastName:string,email:string,phoneNumber:string,"
    "countryCode:string,adultCount:bigint,childrenCount:bigint,infantCount:bigint,"
    "petCount:bigint>")

# raw_orders JSON columns
FEE_ITEM = f"struct<name:string,grossAmount:{MONEY},isEditable:boolean>"
ORDER_FEES = (f"struct<cleaningFee:struct<grossAmount:{MONEY},netAmount:{MONEY}>,"
              f"otherFees:array<{FEE_ITEM}>>")
ORDER_RENT = (
    f"struct<rentBreakdowns:array<struct<date:string,amount:{MONEY}>>,grossPrice:{MONEY},"
    f"netPrice:{MONEY},listPrice:{MONEY},discount:{MONEY},extraGuestsNetPrice:{MONEY},"
    f"rentNetPrice:{MONEY},taxAmount:{MONEY},taxationRate:{MONEY}>")

# raw_messages JSON columns
MESSAGE_CONTENT = "struct<subject:string,text:string>"
ATTACHMENTS = "array<struct<uri:string>>"

# raw_properties JSON columns
AREA = f"struct<size:{MONEY},unitType:string>"
ADDRESS = (f"struct<address:string,address2:string,city:string,state:string,zipCode:string,"
           f"countryCode:string,latitude:{MONEY},longitude:{MONEY}>")
AVAILABILITY = ("struct<airbnbBookingStrategy:string,bookingDotComBookingStrategy:string,"
                "allowBookingRequestWhenOutOfLeadTime:boolean,baseGuests:bigint>")
PRICING = (f"struct<currency:string,dailyRate:{MONEY},cleaningFee:{MONEY},"
           f"cleaningFeeTaxRate:{MONEY},extraGuestFee:{MONEY},fullPaymentTiming:bigint,"
           f"daysOverWhichTaxRateChargeShouldBeIgnored:bigint>")
BOOKING_DOT_COM_DATA = ("struct<active:boolean,activeForAgency:boolean,"
                        "cancellationPolicyCode:string,contactEmployeeUid:string,roomName:string>")
HVMI_DATA = "struct<active:boolean,activeForAgency:boolean>"
AIRBNB_DATA = "struct<airbnbId:string,active:boolean>"

# raw_property_reviews_airbnb JSON column
RATING_CATEGORIES = "array<struct<category:string,rate:bigint,comment:string>>"

# Records of API responses, camelCase as landed.
LEAD_RECORD = (
    "struct<uid:string,propertyUid:string,agencyUid:string,externalBookingId:string,"
    "type:string,source:string,status:string,checkInLocalDateTime:string,"
    "checkOutLocalDateTime:string,bookedUtcDateTime:string,"
    f"assignee:{ASSIGNEE},metadata:{LEAD_METADATA},guestInformation:{GUEST_INFORMATION}>")
THREAD_RECORD = (
    "struct<uid:string,lastUpdateDate:string,"
    "participants:array<struct<participantType:string,participantUid:string>>,"
    "participantsReadStatuses:array<struct<participantUid:string,status:string>>>")
MESSAGE_RECORD = (
    "struct<uid:string,threadUid:string,leadUid:string,createdUtcDateTime:string,"
    f"senderType:string,type:string,status:string,content:{MESSAGE_CONTENT},"
    f"attachments:{ATTACHMENTS}>")
ORDER_RECORD = (
    f"struct<uid:string,leadUid:string,currency:string,totalAmount:{MONEY},"
    f"fees:{ORDER_FEES},rent:{ORDER_RENT},updatedUtcDateTime:string>")
TRANSACTION_RECORD = (
    f"struct<uid:string,orderUid:string,type:string,status:string,amount:{MONEY},"
    "manual:boolean,createdZonedDateTime:string>")
PROPERTY_RECORD = (
    "struct<uid:string,agencyUid:string,name:string,propertyType:string,isActive:boolean,"
    "bedrooms:bigint,updatedUtcDateTime:string,"
    "address:struct<city:string,countryCode:string>,"
    "airbnbData:struct<airbnbId:string,active:boolean>>")
AMENITY_RECORD = "struct<uid:string,amenity:string,category:string,description:string>"
RULE_RECORD = "struct<rule:string,channels:struct<AIRBNB:boolean,BOOKINGDOTCOM:boolean,GOOGLE:boolean>>"
DESCRIPTION_RECORD = (
    "struct<locale:string,name:string,summary:string,shortSummary:string,"
    "neighbourhood:string,access:string,space:string,notes:string>")
CHANNEL_LINK_RECORD = "struct<channel:string,url:string>"
PROPERTY_OWNER_RECORD = (
    "struct<owner:struct<uid:string>,copyOwnerWhenBookingConfirmed:boolean,"
    "collectAndRemitTaxes:boolean,ownerNotes:string>")
BOOKING_STATUS_RECORD = "struct<uid:string,status:string>"
BOOKING_SETTINGS_RECORD = (
    "struct<hotelId:string,roomId:string,roomType:string,roomName:string,bookingType:string,"
    "cancellationPolicyCode:string,primaryContactUid:string,"
    "primaryCheckInMethod:struct<type:string,brandName:string>,"
    "alternativeCheckInMethod:struct<type:string,when:string,how:string>>")
_SCORE = f"struct<score:{MONEY},maxScore:{MONEY},areaAverageScore:{MONEY}>"
REVIEW_SCORES_RECORD = (
    f"struct<replyScore:{_SCORE},contentScore:{_SCORE},reviewScore:{_SCORE},"
    f"qualityRatingScore:{_SCORE},workFriendlyScore:{_SCORE}>")
CALENDAR_ENTRY_RECORD = (
    f"struct<propertyUid:string,date:string,pricing:struct<value:{MONEY},currency:string>,"
    "availability:struct<unavailable:boolean,unavailabilityReason:string,"
    "minimumStayLength:bigint,maximumStayLength:bigint,availableForCheckIn:boolean,"
    "availableForCheckOut:boolean>>")
OWNER_RECORD = (
    "struct<uid:string,firstName:string,lastName:string,email:string,phoneNumber:string,"
    "phoneNumberAreaCode:string,isActive:boolean,permissionTypes:array<string>,"
    f"agencyCommissionRate:{MONEY},externalCalendarUrl:string,pictureUrl:string>")
EMPLOYEE_RECORD = (
    "struct<uid:string,agencyUid:string,firstName:string,lastName:string,email:string,"
    "role:string,phoneNumber:string,phoneAreaCode:string>")
PROMO_CODE_RECORD = (
    f"struct<uid:string,propertyUid:string,agencyUid:string,code:string,type:string,"
    f"value:{MONEY},status:string,singleUsage:boolean,validFromUtcDateTime:string,"
    "validToUtcDateTime:string,expirationUtcDateTime:string>")


# Landed raw tables and their declared columns, read with these schemas
# instead of inferring them from file footers.
RAW_TABLE_SCHEMAS = {
    "raw_leads": (
        "uid string, property_uid string, agency_uid string, external_booking_id string, "
        "type string, source string, status string, extra_notes string, "
        "check_in_local_date_time string, check_out_local_date_time string, "
        "booked_utc_date_time string, assignee string, metadata string, "
        "guest_information string, _load_id string, _loaded_at timestamp"
    ),
    "raw_orders": (
        "uid string, lead_uid string, external_order_id string, currency string, "
        "total_amount decimal(24,9), total_taxes_amount decimal(24,9), "
        "security_deposit decimal(24,9), creation_utc_date_time string, "
        "updated_utc_date_time string, fees string, rent string, _load_id string"
    ),
    "raw_transactions": (
        "uid string, order_uid string, type string, status string, amount decimal(24,9), "
        "manual boolean, created_zoned_date_time string, _load_id string"
    ),
    "raw_messages": (
        "uid string, thread_uid string, lead_uid string, type string, status string, "
        "sender_type string, created_utc_date_time string, content string, attachments string, "
        "_load_id string"
    ),
    "raw_properties": (
        "uid string, agency_uid string, name string, property_type string, listing_type string, "
        "room_type string, business_type string, is_active boolean, bedrooms bigint, "
        "beds bigint, bathrooms decimal(24,9), number_of_floors bigint, picture_link string, "
        "updated_utc_date_time string, area string, address string, availability string, "
        "pricing string, booking_dot_com_data string, hvmi_data string, airbnb_data string, "
        "_load_id string"
    ),
    "raw_property_calendar": (
        "property_uid string, date string, pricing__value decimal(24,9), "
        "pricing__currency string, availability__unavailable boolean, "
        "availability__unavailability_reason string, availability__minimum_stay_length bigint, "
        "availability__maximum_stay_length bigint, availability__available_for_check_in boolean, "
        "availability__available_for_check_out boolean, "
        "adjusted_by_custom_pricing_period boolean, _load_id string"
    ),
    "raw_property_reviews_airbnb": (
        "uid string, property_uid string, lead_uid string, creation_date string, "
        "guest_name string, rating bigint, public_review string, private_note string, "
        "rating_categories string, _load_id string"
    ),
    "raw_agency": (
        "uid string, name string, agency_email_address string, phone_number string, "
        "website string, currency string, address1 string, city string, state string, "
        "zip_code string, country_code string, _load_id string"
    ),
    "api_responses": (
        "response_id bigint, endpoint string, parent_key string, request_cursor string, "
        "status int, body string, quota_remaining bigint, fetched_at timestamp, _load_id string"
    ),
    "sync_state": (
        "feed string, property_uid string, last_synced string"
    ),
    "enrichment_ledger": (
        "endpoint string, uid string, added_at timestamp"
    ),
    "calling_codes": (
        "country_name string, iso_2 string, calling_code bigint, expected_regex string"
    ),
}
